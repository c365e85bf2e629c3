-- Seven-field listing records for genres [14, 878], pages up to 3.
SELECT r.title, l."Director" AS director, l."BoxOffice" AS box_office, r.vote_average AS ratings,
       r.genre_id AS genre, l."Runtime" AS runtime, left(r.release_date, 4) AS year_of_publishing
FROM {{_resolved_rows}} r
LEFT JOIN {{latest_valid_responses}} l ON NULLIF(r.imdb_id, '') = l.request_key
WHERE r.genre_id IN (14, 878) AND r.page <= least(3, r.total)
