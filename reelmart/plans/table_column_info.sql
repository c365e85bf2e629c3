-- Type and non-null count of each trusted-details column.
WITH t AS (SELECT * FROM {{trusted_details}})
SELECT 'Title' AS column_name, 'string' AS data_type, COUNT("Title") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'Year' AS column_name, 'int' AS data_type, COUNT("Year") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'Runtime' AS column_name, 'int' AS data_type, COUNT("Runtime") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'Director' AS column_name, 'string' AS data_type, COUNT("Director") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'Country' AS column_name, 'string' AS data_type, COUNT("Country") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'BoxOffice' AS column_name, 'bigint' AS data_type, COUNT("BoxOffice") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'imdbRating' AS column_name, 'float' AS data_type, COUNT("imdbRating") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'imdbVotes' AS column_name, 'int' AS data_type, COUNT("imdbVotes") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'imdbID' AS column_name, 'int' AS data_type, COUNT("imdbID") AS non_null, COUNT(*) AS rows FROM t
UNION ALL
SELECT 'Language' AS column_name, 'string' AS data_type, COUNT("Language") AS non_null, COUNT(*) AS rows FROM t
