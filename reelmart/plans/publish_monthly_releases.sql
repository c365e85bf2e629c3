-- What each monthly release of current details and both stars changed.
WITH answers AS (SELECT *, CAST(date_trunc('month', fetched_at AT TIME ZONE 'UTC') AS DATE) AS fetched FROM {{_typed_answers}} WHERE "imdbID" IS NOT NULL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT fetched AS month FROM answers)),
details AS (
  SELECT m.month, a.* FROM months m JOIN answers a ON a.fetched <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, a."imdbID" ORDER BY fetched_at DESC, response_id DESC) = 1
),
tables AS (
  SELECT 'current_details' AS table_name, month, "imdbID", concat_ws('|', coalesce("Title", '-'), coalesce("Year", -1), coalesce("Runtime", -1), coalesce("Director", '-'), coalesce("Country", '-'), coalesce("BoxOffice", -1), coalesce("imdbRating", -1), coalesce("imdbVotes", -1), coalesce("Language", '-')) AS content FROM details
  UNION ALL SELECT 'box_office', month, "imdbID", concat_ws('|', "Title", "Year", "Runtime", "Director", "Country", "BoxOffice", "Language") FROM details
  WHERE "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL AND "BoxOffice" IS NOT NULL AND "Language" IS NOT NULL
  UNION ALL SELECT 'ratings', month, "imdbID", concat_ws('|', "Title", "Year", "Runtime", "Director", "Country", "imdbRating", "imdbVotes", "Language") FROM details
  WHERE "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL AND "imdbRating" IS NOT NULL AND "imdbVotes" IS NOT NULL AND "Language" IS NOT NULL
),
pairs AS (
  SELECT month, table_name, "imdbID", content AS now, NULL AS earlier FROM tables
  UNION ALL SELECT m.month, table_name, "imdbID", NULL, content FROM tables t JOIN months m ON m.previous = t.month
),
films AS (SELECT month, table_name, "imdbID", max(now) AS now, max(earlier) AS earlier FROM pairs GROUP BY ALL)
SELECT m.month, n.table_name, count(now) AS films, count(*) FILTER (WHERE now IS NOT NULL AND earlier IS NULL) AS added,
  count(*) FILTER (WHERE now IS NULL AND earlier IS NOT NULL) AS removed, count(*) FILTER (WHERE now <> earlier) AS changed
FROM months m CROSS JOIN (VALUES ('current_details'), ('box_office'), ('ratings')) AS n(table_name)
LEFT JOIN films f ON f.month = m.month AND f.table_name = n.table_name GROUP BY m.month, n.table_name
