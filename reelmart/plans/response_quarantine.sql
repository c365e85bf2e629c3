-- Unusable answers with the reason and the body's Error text.
SELECT response_id, request_key, fetched_at, outcome AS reason,
       CASE WHEN outcome IN ('no_flag', 'rejected') THEN CASE json_type(body, '$."Error"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Error"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Error"') AS VARCHAR) END END AS error
FROM {{_classified_responses}} WHERE outcome <> 'valid'
