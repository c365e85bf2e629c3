-- Films whose newest answer is complete; directors numbered by the first complete answer naming them.
WITH members AS (
  SELECT "Director", row_number() OVER (ORDER BY min(response_id)) - 1 AS "DirectorId"
  FROM {{_typed_answers}}
  WHERE "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL
    AND "BoxOffice" IS NOT NULL AND "imdbID" IS NOT NULL AND "Language" IS NOT NULL
  GROUP BY "Director"
)
SELECT "imdbID", "Title", "Year", "Runtime", "Country", "BoxOffice", "Language", "DirectorId", "Director"
FROM {{upsert_current_details}} JOIN members USING ("Director")
WHERE "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Country" IS NOT NULL
  AND "BoxOffice" IS NOT NULL AND "Language" IS NOT NULL
