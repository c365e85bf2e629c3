-- Every answer with its UTC fetch date.
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, response_id, request_key, fetched_at, body FROM detail_responses
