-- Key lines that find a valid answer.
WITH k AS (SELECT key FROM {{_key_entries}}),
v AS (SELECT DISTINCT request_key FROM {{_valid_responses}})
SELECT COUNT(*) AS key_lines, COUNT(*) FILTER (WHERE key = '') AS blank_keys,
       COUNT(*) FILTER (WHERE key <> '' AND key IN (SELECT request_key FROM v)) AS succeeded,
       COUNT(*) FILTER (WHERE key <> '' AND key NOT IN (SELECT request_key FROM v)) AS failed
FROM k
