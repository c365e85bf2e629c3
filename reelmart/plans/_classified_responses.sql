SELECT *, CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
       WHEN NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
       WHEN json_type(body, '$."Response"') IS NULL OR json_type(body, '$."Response"') = 'NULL' THEN 'no_flag'
       WHEN lower(CASE json_type(body, '$."Response"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Response"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Response"') AS VARCHAR) END) = 'true' THEN 'valid'
       ELSE 'rejected' END AS outcome FROM detail_responses
