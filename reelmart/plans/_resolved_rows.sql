SELECT l.*, c.imdb_id FROM {{_listing_rows}} l LEFT JOIN {{_crosswalk}} c ON l.tmdb_id = c.tmdb_id
