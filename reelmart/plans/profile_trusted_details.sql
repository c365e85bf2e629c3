-- Numeric profile with exact, linearly interpolated quartiles.
WITH t AS (SELECT * FROM {{trusted_details}})
SELECT 'Year' AS column_name, COUNT("Year") AS count, AVG(CAST("Year" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("Year" AS DOUBLE)) AS stddev, CAST(MIN("Year") AS DOUBLE) AS min, quantile_cont(CAST("Year" AS DOUBLE), 0.25) AS q25, quantile_cont(CAST("Year" AS DOUBLE), 0.5) AS q50, quantile_cont(CAST("Year" AS DOUBLE), 0.75) AS q75, CAST(MAX("Year") AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'Runtime' AS column_name, COUNT("Runtime") AS count, AVG(CAST("Runtime" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("Runtime" AS DOUBLE)) AS stddev, CAST(MIN("Runtime") AS DOUBLE) AS min, quantile_cont(CAST("Runtime" AS DOUBLE), 0.25) AS q25, quantile_cont(CAST("Runtime" AS DOUBLE), 0.5) AS q50, quantile_cont(CAST("Runtime" AS DOUBLE), 0.75) AS q75, CAST(MAX("Runtime") AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'BoxOffice' AS column_name, COUNT("BoxOffice") AS count, AVG(CAST("BoxOffice" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("BoxOffice" AS DOUBLE)) AS stddev, CAST(MIN("BoxOffice") AS DOUBLE) AS min, quantile_cont(CAST("BoxOffice" AS DOUBLE), 0.25) AS q25, quantile_cont(CAST("BoxOffice" AS DOUBLE), 0.5) AS q50, quantile_cont(CAST("BoxOffice" AS DOUBLE), 0.75) AS q75, CAST(MAX("BoxOffice") AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'imdbRating' AS column_name, COUNT("imdbRating") AS count, AVG(CAST("imdbRating" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("imdbRating" AS DOUBLE)) AS stddev, CAST(MIN("imdbRating") AS DOUBLE) AS min, quantile_cont(CAST("imdbRating" AS DOUBLE), 0.25) AS q25, quantile_cont(CAST("imdbRating" AS DOUBLE), 0.5) AS q50, quantile_cont(CAST("imdbRating" AS DOUBLE), 0.75) AS q75, CAST(MAX("imdbRating") AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'imdbVotes' AS column_name, COUNT("imdbVotes") AS count, AVG(CAST("imdbVotes" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("imdbVotes" AS DOUBLE)) AS stddev, CAST(MIN("imdbVotes") AS DOUBLE) AS min, quantile_cont(CAST("imdbVotes" AS DOUBLE), 0.25) AS q25, quantile_cont(CAST("imdbVotes" AS DOUBLE), 0.5) AS q50, quantile_cont(CAST("imdbVotes" AS DOUBLE), 0.75) AS q75, CAST(MAX("imdbVotes") AS DOUBLE) AS max FROM t
UNION ALL
SELECT 'imdbID' AS column_name, COUNT("imdbID") AS count, AVG(CAST("imdbID" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("imdbID" AS DOUBLE)) AS stddev, CAST(MIN("imdbID") AS DOUBLE) AS min, quantile_cont(CAST("imdbID" AS DOUBLE), 0.25) AS q25, quantile_cont(CAST("imdbID" AS DOUBLE), 0.5) AS q50, quantile_cont(CAST("imdbID" AS DOUBLE), 0.75) AS q75, CAST(MAX("imdbID") AS DOUBLE) AS max FROM t
