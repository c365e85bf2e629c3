-- Record and object counts of readable batch files against the limit of 100.
WITH ok AS (
  SELECT file_path, CAST(content AS JSON) AS doc,
         regexp_extract(file_path, '(^|/)raw/omdb/json/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) AS y,
         regexp_extract(file_path, '(^|/)raw/omdb/json/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS m,
         regexp_extract(file_path, '(^|/)raw/omdb/json/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 4) AS d
  FROM detail_batches WHERE json_valid(content) AND json_type(content) = 'ARRAY'
)
SELECT file_path,
       CASE WHEN y <> '' THEN TRY_CAST(y || '-' || m || '-' || d AS DATE) END AS run_date,
       CAST(json_array_length(doc) AS INTEGER) AS records,
       CAST(len(list_filter(json_extract(doc, '$[*]'), lambda e: json_type(e) = 'OBJECT')) AS INTEGER) AS objects,
       json_array_length(doc) > 100 AS oversize
FROM ok
