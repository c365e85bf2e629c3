-- Summary statistics of every column of three tables.
WITH trusted_details AS (SELECT * FROM {{trusted_details}}),
trusted_details_narrow AS (SELECT * FROM {{trusted_details_narrow}}),
complete_director_dim AS (SELECT * FROM {{complete_director_dim}})
SELECT 'trusted_details' AS table_name, 'Title' AS column_name, count("Title") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Title") AS VARCHAR) AS min, CAST(max("Title") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'Year' AS column_name, count("Year") AS count, avg(CAST("Year" AS DOUBLE)) AS mean, stddev_samp(CAST("Year" AS DOUBLE)) AS stddev, CAST(min("Year") AS VARCHAR) AS min, CAST(max("Year") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'Runtime' AS column_name, count("Runtime") AS count, avg(CAST("Runtime" AS DOUBLE)) AS mean, stddev_samp(CAST("Runtime" AS DOUBLE)) AS stddev, CAST(min("Runtime") AS VARCHAR) AS min, CAST(max("Runtime") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'Director' AS column_name, count("Director") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Director") AS VARCHAR) AS min, CAST(max("Director") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'Country' AS column_name, count("Country") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Country") AS VARCHAR) AS min, CAST(max("Country") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'BoxOffice' AS column_name, count("BoxOffice") AS count, avg(CAST("BoxOffice" AS DOUBLE)) AS mean, stddev_samp(CAST("BoxOffice" AS DOUBLE)) AS stddev, CAST(min("BoxOffice") AS VARCHAR) AS min, CAST(max("BoxOffice") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'imdbRating' AS column_name, count("imdbRating") AS count, avg(CAST("imdbRating" AS DOUBLE)) AS mean, stddev_samp(CAST("imdbRating" AS DOUBLE)) AS stddev, CAST(min("imdbRating") AS VARCHAR) AS min, CAST(max("imdbRating") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'imdbVotes' AS column_name, count("imdbVotes") AS count, avg(CAST("imdbVotes" AS DOUBLE)) AS mean, stddev_samp(CAST("imdbVotes" AS DOUBLE)) AS stddev, CAST(min("imdbVotes") AS VARCHAR) AS min, CAST(max("imdbVotes") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'imdbID' AS column_name, count("imdbID") AS count, avg(CAST("imdbID" AS DOUBLE)) AS mean, stddev_samp(CAST("imdbID" AS DOUBLE)) AS stddev, CAST(min("imdbID") AS VARCHAR) AS min, CAST(max("imdbID") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details' AS table_name, 'Language' AS column_name, count("Language") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Language") AS VARCHAR) AS min, CAST(max("Language") AS VARCHAR) AS max FROM trusted_details
UNION ALL
SELECT 'trusted_details_narrow' AS table_name, 'Title' AS column_name, count("Title") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Title") AS VARCHAR) AS min, CAST(max("Title") AS VARCHAR) AS max FROM trusted_details_narrow
UNION ALL
SELECT 'trusted_details_narrow' AS table_name, 'Year' AS column_name, count("Year") AS count, avg(CAST("Year" AS DOUBLE)) AS mean, stddev_samp(CAST("Year" AS DOUBLE)) AS stddev, CAST(min("Year") AS VARCHAR) AS min, CAST(max("Year") AS VARCHAR) AS max FROM trusted_details_narrow
UNION ALL
SELECT 'trusted_details_narrow' AS table_name, 'Runtime' AS column_name, count("Runtime") AS count, avg(CAST("Runtime" AS DOUBLE)) AS mean, stddev_samp(CAST("Runtime" AS DOUBLE)) AS stddev, CAST(min("Runtime") AS VARCHAR) AS min, CAST(max("Runtime") AS VARCHAR) AS max FROM trusted_details_narrow
UNION ALL
SELECT 'trusted_details_narrow' AS table_name, 'Director' AS column_name, count("Director") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Director") AS VARCHAR) AS min, CAST(max("Director") AS VARCHAR) AS max FROM trusted_details_narrow
UNION ALL
SELECT 'trusted_details_narrow' AS table_name, 'Country' AS column_name, count("Country") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Country") AS VARCHAR) AS min, CAST(max("Country") AS VARCHAR) AS max FROM trusted_details_narrow
UNION ALL
SELECT 'trusted_details_narrow' AS table_name, 'BoxOffice' AS column_name, count("BoxOffice") AS count, avg(CAST("BoxOffice" AS DOUBLE)) AS mean, stddev_samp(CAST("BoxOffice" AS DOUBLE)) AS stddev, CAST(min("BoxOffice") AS VARCHAR) AS min, CAST(max("BoxOffice") AS VARCHAR) AS max FROM trusted_details_narrow
UNION ALL
SELECT 'complete_director_dim' AS table_name, 'Director' AS column_name, count("Director") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min("Director") AS VARCHAR) AS min, CAST(max("Director") AS VARCHAR) AS max FROM complete_director_dim
UNION ALL
SELECT 'complete_director_dim' AS table_name, 'DirectorId' AS column_name, count("DirectorId") AS count, avg(CAST("DirectorId" AS DOUBLE)) AS mean, stddev_samp(CAST("DirectorId" AS DOUBLE)) AS stddev, CAST(min("DirectorId") AS VARCHAR) AS min, CAST(max("DirectorId") AS VARCHAR) AS max FROM complete_director_dim
