SELECT tmdb_id, CASE WHEN json_valid(body) THEN NULLIF(CASE json_type(body, '$."imdb_id"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdb_id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdb_id"') AS VARCHAR) END, '') END AS imdb_id
FROM id_crosswalk
QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY fetched_at DESC, body DESC) = 1
