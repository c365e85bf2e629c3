-- Every listed key's latest valid answer, numbered and batched by 100.
WITH rec AS (
  SELECT e.position, l."Title", l."Year", l."Runtime", l."Director", l."Country", l."BoxOffice", l."imdbRating", l."imdbVotes", l."imdbID", l."Language"
  FROM {{_key_entries}} e JOIN {{latest_valid_responses}} l ON e.key = l.request_key
  WHERE e.key <> ''
)
SELECT row_number() OVER (ORDER BY position) - 1 AS seq,
       CAST((row_number() OVER (ORDER BY position) - 1) // 100 + 1 AS INTEGER) AS batch,
       position, "Title", "Year", "Runtime", "Director", "Country", "BoxOffice", "imdbRating", "imdbVotes", "imdbID", "Language"
FROM rec
