-- Summary statistics of the complete fact.
WITH t AS (SELECT * FROM {{complete_fact}})
SELECT 'Title' AS column_name, COUNT("Title") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("Title") AS min, MAX("Title") AS max FROM t
UNION ALL
SELECT 'Year' AS column_name, COUNT("Year") AS count, AVG(CAST("Year" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("Year" AS DOUBLE)) AS stddev, CAST(MIN("Year") AS VARCHAR) AS min, CAST(MAX("Year") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'Runtime' AS column_name, COUNT("Runtime") AS count, AVG(CAST("Runtime" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("Runtime" AS DOUBLE)) AS stddev, CAST(MIN("Runtime") AS VARCHAR) AS min, CAST(MAX("Runtime") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'Country' AS column_name, COUNT("Country") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("Country") AS min, MAX("Country") AS max FROM t
UNION ALL
SELECT 'BoxOffice' AS column_name, COUNT("BoxOffice") AS count, AVG(CAST("BoxOffice" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("BoxOffice" AS DOUBLE)) AS stddev, CAST(MIN("BoxOffice") AS VARCHAR) AS min, CAST(MAX("BoxOffice") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'imdbRating' AS column_name, COUNT("imdbRating") AS count, AVG(CAST("imdbRating" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("imdbRating" AS DOUBLE)) AS stddev, CAST(MIN("imdbRating") AS VARCHAR) AS min, CAST(MAX("imdbRating") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'imdbVotes' AS column_name, COUNT("imdbVotes") AS count, AVG(CAST("imdbVotes" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("imdbVotes" AS DOUBLE)) AS stddev, CAST(MIN("imdbVotes") AS VARCHAR) AS min, CAST(MAX("imdbVotes") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'imdbID' AS column_name, COUNT("imdbID") AS count, AVG(CAST("imdbID" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("imdbID" AS DOUBLE)) AS stddev, CAST(MIN("imdbID") AS VARCHAR) AS min, CAST(MAX("imdbID") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'Language' AS column_name, COUNT("Language") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("Language") AS min, MAX("Language") AS max FROM t
UNION ALL
SELECT 'DirectorId' AS column_name, COUNT("DirectorId") AS count, AVG(CAST("DirectorId" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("DirectorId" AS DOUBLE)) AS stddev, CAST(MIN("DirectorId") AS VARCHAR) AS min, CAST(MAX("DirectorId") AS VARCHAR) AS max FROM t
