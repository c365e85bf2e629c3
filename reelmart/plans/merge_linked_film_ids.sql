-- Ids joined by chains of links, followed from every id.
WITH RECURSIVE links AS (
  SELECT 'title ' || request_key AS a, 'title ' || "imdbID" AS b FROM {{latest_valid_responses}}
  WHERE regexp_matches(request_key, '\S') AND request_key <> 'N/A' AND regexp_matches("imdbID", '\S') AND "imdbID" <> 'N/A'
  UNION SELECT 'listing ' || tmdb_id, 'title ' || imdb_id FROM {{_crosswalk}} WHERE regexp_matches(imdb_id, '\S') AND imdb_id <> 'N/A'
),
ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a AS start, a AS id FROM ways UNION SELECT r.start, l.b FROM reached r JOIN ways l ON l.a = r.id)
SELECT split_part(start, ' ', 1) AS source, start[instr(start, ' ') + 1:] AS id, min(r.id[7:]) FILTER (WHERE r.id LIKE 'title %') AS film_id, count(*) AS ids
FROM reached r GROUP BY start
