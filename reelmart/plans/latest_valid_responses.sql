-- Per request key, its latest valid answer with the ten fields as text.
SELECT request_key, response_id, fetched_at,
  CASE json_type(body, '$."Title"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Title"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Title"') AS VARCHAR) END AS "Title",
  CASE json_type(body, '$."Year"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Year"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Year"') AS VARCHAR) END AS "Year",
  CASE json_type(body, '$."Runtime"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Runtime"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Runtime"') AS VARCHAR) END AS "Runtime",
  CASE json_type(body, '$."Director"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Director"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Director"') AS VARCHAR) END AS "Director",
  CASE json_type(body, '$."Country"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Country"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Country"') AS VARCHAR) END AS "Country",
  CASE json_type(body, '$."BoxOffice"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."BoxOffice"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."BoxOffice"') AS VARCHAR) END AS "BoxOffice",
  CASE json_type(body, '$."imdbRating"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdbRating"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdbRating"') AS VARCHAR) END AS "imdbRating",
  CASE json_type(body, '$."imdbVotes"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdbVotes"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdbVotes"') AS VARCHAR) END AS "imdbVotes",
  CASE json_type(body, '$."imdbID"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdbID"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdbID"') AS VARCHAR) END AS "imdbID",
  CASE json_type(body, '$."Language"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Language"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Language"') AS VARCHAR) END AS "Language"
FROM {{_valid_responses}}
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
