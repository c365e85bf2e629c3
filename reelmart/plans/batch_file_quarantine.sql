-- Batch files whose content is not a JSON array.
SELECT file_path, landed_at,
       CASE WHEN content IS NULL OR NOT json_valid(content) THEN 'not_json' ELSE 'not_array' END AS reason,
       CAST(COALESCE(length(content), 0) AS BIGINT) AS chars
FROM detail_batches
WHERE content IS NULL OR NOT json_valid(content) OR json_type(content) <> 'ARRAY'
