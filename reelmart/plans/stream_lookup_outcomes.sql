-- Answers per UTC fetch date and outcome.
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, outcome, COUNT(*) AS responses
FROM {{_classified_responses}} GROUP BY 1, 2
