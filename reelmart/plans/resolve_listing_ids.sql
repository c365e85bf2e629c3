-- Listed films with the title id their listing id resolves to.
SELECT genre_id, page, position, tmdb_id, imdb_id FROM {{_resolved_rows}}
