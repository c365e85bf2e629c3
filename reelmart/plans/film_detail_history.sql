-- Per film, its runs of equal details in time order.
WITH marked AS (
  SELECT *, CASE WHEN row_number() OVER film > 1 AND "Title" IS NOT DISTINCT FROM lag("Title") OVER film AND "Year" IS NOT DISTINCT FROM lag("Year") OVER film AND "Runtime" IS NOT DISTINCT FROM lag("Runtime") OVER film AND "Director" IS NOT DISTINCT FROM lag("Director") OVER film AND "Country" IS NOT DISTINCT FROM lag("Country") OVER film AND "BoxOffice" IS NOT DISTINCT FROM lag("BoxOffice") OVER film AND "imdbRating" IS NOT DISTINCT FROM lag("imdbRating") OVER film AND "imdbVotes" IS NOT DISTINCT FROM lag("imdbVotes") OVER film AND "Language" IS NOT DISTINCT FROM lag("Language") OVER film THEN 0 ELSE 1 END AS starts
  FROM {{_typed_answers}} WHERE "imdbID" IS NOT NULL
  WINDOW film AS (PARTITION BY "imdbID" ORDER BY fetched_at, response_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY "imdbID" ORDER BY fetched_at, response_id) AS version FROM marked
),
versions AS (
  SELECT "imdbID", version, min(fetched_at) AS valid_from, count(*) AS responses, any_value("Title") AS "Title", any_value("Year") AS "Year", any_value("Runtime") AS "Runtime", any_value("Director") AS "Director", any_value("Country") AS "Country", any_value("BoxOffice") AS "BoxOffice", any_value("imdbRating") AS "imdbRating", any_value("imdbVotes") AS "imdbVotes", any_value("Language") AS "Language"
  FROM numbered GROUP BY "imdbID", version
)
SELECT "imdbID", version, valid_from, lead(valid_from) OVER (PARTITION BY "imdbID" ORDER BY version) AS valid_to, responses, "Title", "Year", "Runtime", "Director", "Country", "BoxOffice", "imdbRating", "imdbVotes", "Language"
FROM versions
