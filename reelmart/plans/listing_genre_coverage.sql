-- Listed, mapped and enriched rows per genre.
SELECT genre_id, COUNT(*) AS listed_rows, COUNT(DISTINCT tmdb_id) AS films,
       COUNT(*) FILTER (WHERE imdb_id IS NOT NULL AND imdb_id <> '') AS mapped_rows,
       COUNT(*) FILTER (WHERE imdb_id IN (SELECT request_key FROM {{_valid_responses}})) AS enriched_rows
FROM {{_resolved_rows}} GROUP BY genre_id
