-- Unmapped listed films and the credits ids that share a listing's title and year.
WITH films AS (SELECT tmdb_id FROM {{unmapped_listing_films}} WHERE tmdb_id IS NOT NULL)
SELECT f.tmdb_id, count(DISTINCT c.id) AS matches, CASE WHEN count(DISTINCT c.id) = 1 THEN min(c.id) END AS imdb_id
FROM films f LEFT JOIN {{listing_results}} l ON l.tmdb_id = f.tmdb_id
LEFT JOIN {{parse_credit_lines}} c ON c."tituloPincipal" = l.title
  AND c."anoLancamento" = TRY_CAST(nullif(regexp_extract(l.release_date, '^[0-9]{4}'), '') AS INTEGER)
GROUP BY f.tmdb_id
