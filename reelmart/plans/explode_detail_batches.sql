-- Landed batch files as one row per object element of their JSON array.
WITH docs AS (
  SELECT file_path, CAST(content AS JSON) AS doc
  FROM detail_batches
  WHERE json_valid(content) AND json_type(content) = 'ARRAY'
),
elems AS (
  SELECT file_path, UNNEST(json_extract(doc, '$[*]')) AS e,
         UNNEST(range(CAST(json_array_length(doc) AS BIGINT))) AS element
  FROM docs
)
SELECT file_path, CAST(element AS INTEGER) AS element,
  CASE json_type(e, '$."Title"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."Title"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."Title"') AS VARCHAR) END AS "Title",
  CASE json_type(e, '$."Year"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."Year"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."Year"') AS VARCHAR) END AS "Year",
  CASE json_type(e, '$."Runtime"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."Runtime"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."Runtime"') AS VARCHAR) END AS "Runtime",
  CASE json_type(e, '$."Director"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."Director"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."Director"') AS VARCHAR) END AS "Director",
  CASE json_type(e, '$."Country"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."Country"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."Country"') AS VARCHAR) END AS "Country",
  CASE json_type(e, '$."BoxOffice"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."BoxOffice"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."BoxOffice"') AS VARCHAR) END AS "BoxOffice",
  CASE json_type(e, '$."imdbRating"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."imdbRating"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."imdbRating"') AS VARCHAR) END AS "imdbRating",
  CASE json_type(e, '$."imdbVotes"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."imdbVotes"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."imdbVotes"') AS VARCHAR) END AS "imdbVotes",
  CASE json_type(e, '$."imdbID"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."imdbID"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."imdbID"') AS VARCHAR) END AS "imdbID",
  CASE json_type(e, '$."Language"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."Language"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$."Language"') AS VARCHAR) END AS "Language"
FROM elems
WHERE json_type(e) = 'OBJECT'
