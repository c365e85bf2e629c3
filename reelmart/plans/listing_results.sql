-- One row per listed film of the latest fetch of each page.
SELECT genre_id, page, position, tmdb_id, title, vote_average, release_date FROM {{_listing_rows}}
