WITH latest AS (
  SELECT * FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY genre_id, page ORDER BY fetched_at DESC, page_id DESC) = 1
),
ok AS (
  SELECT genre_id, page, CAST(body AS JSON) AS doc,
         greatest(1, COALESCE(TRY_CAST(json_extract(body, '$.total_pages') AS INTEGER), 1)) AS total
  FROM latest
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
),
el AS (
  SELECT genre_id, page, total, UNNEST(json_extract(doc, '$.results[*]')) AS r,
         UNNEST(range(CAST(json_array_length(doc, '$.results') AS BIGINT))) AS position
  FROM ok WHERE page <= total
)
SELECT genre_id, page, total, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS tmdb_id,
       CASE json_type(r, '$."title"') WHEN 'VARCHAR' THEN json_extract_string(r, '$."title"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(r, '$."title"') AS VARCHAR) END AS title,
       TRY_CAST(json_extract(r, '$.vote_average') AS DOUBLE) AS vote_average,
       CASE json_type(r, '$."release_date"') WHEN 'VARCHAR' THEN json_extract_string(r, '$."release_date"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(r, '$."release_date"') AS VARCHAR) END AS release_date
FROM el
