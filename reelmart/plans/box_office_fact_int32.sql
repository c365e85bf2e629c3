-- Box-office fact with box office read as a 32-bit integer.
WITH rows AS (SELECT * FROM {{_trusted_details_int32}} WHERE "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL AND "BoxOffice" IS NOT NULL AND "imdbID" IS NOT NULL AND "Language" IS NOT NULL),
dim AS (SELECT "Director", CAST(row_number() OVER (ORDER BY "Director") - 1 AS BIGINT) AS "DirectorId"
        FROM (SELECT DISTINCT "Director" FROM rows))
SELECT r."Title", r."Year", r."Runtime", r."Country", r."BoxOffice", r."imdbID", r."Language", d."DirectorId"
FROM rows r JOIN dim d ON r."Director" = d."Director"
