-- Listing ids without a usable title id.
SELECT tmdb_id, COUNT(*) AS listings, tmdb_id IN (SELECT tmdb_id FROM id_crosswalk) AS has_crosswalk
FROM {{_resolved_rows}} WHERE imdb_id IS NULL GROUP BY tmdb_id
