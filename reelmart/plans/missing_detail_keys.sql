-- Distinct non-blank keys with no valid answer, with their line counts.
SELECT key, COUNT(*) AS occurrences FROM {{_key_entries}}
WHERE key <> '' AND key NOT IN (SELECT request_key FROM {{_valid_responses}})
GROUP BY key
