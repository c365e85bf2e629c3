-- Per fetch date, the listed keys with a valid answer of that date, and their files of 100.
WITH answered AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, request_key FROM {{_valid_responses}})
SELECT run_date, count(*) AS records, CAST(ceil(count(*) / 100) AS BIGINT) AS batch_files
FROM {{_key_entries}} JOIN answered ON key = request_key WHERE key <> '' GROUP BY run_date
