-- Six-column trusted details, deduplicated on those six columns.
SELECT DISTINCT
  "Title" AS "Title",
  TRY_CAST(NULLIF(regexp_extract("Year", '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS "Year",
  TRY_CAST(NULLIF(regexp_replace("Runtime", '[^0-9]', '', 'g'), '') AS INTEGER) AS "Runtime",
  "Director" AS "Director",
  "Country" AS "Country",
  TRY_CAST(NULLIF(regexp_replace("BoxOffice", '[^0-9]', '', 'g'), '') AS BIGINT) AS "BoxOffice"
FROM (SELECT NULLIF("Title", 'N/A') AS "Title", NULLIF("Year", 'N/A') AS "Year", NULLIF("Runtime", 'N/A') AS "Runtime", NULLIF("Director", 'N/A') AS "Director", NULLIF("Country", 'N/A') AS "Country", NULLIF("BoxOffice", 'N/A') AS "BoxOffice" FROM {{explode_detail_batches}})
