SELECT DISTINCT
  "Title" AS "Title",
  TRY_CAST(NULLIF(regexp_extract("Year", '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS "Year",
  TRY_CAST(NULLIF(regexp_replace("Runtime", '[^0-9]', '', 'g'), '') AS INTEGER) AS "Runtime",
  "Director" AS "Director",
  "Country" AS "Country",
  TRY_CAST(NULLIF(regexp_replace("BoxOffice", '[^0-9]', '', 'g'), '') AS INTEGER) AS "BoxOffice",
  CASE WHEN regexp_matches("imdbRating", '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST("imdbRating" AS FLOAT) END AS "imdbRating",
  TRY_CAST(NULLIF(regexp_replace("imdbVotes", '[^0-9]', '', 'g'), '') AS INTEGER) AS "imdbVotes",
  TRY_CAST(NULLIF(regexp_replace("imdbID", '[^0-9]', '', 'g'), '') AS INTEGER) AS "imdbID",
  "Language" AS "Language"
FROM (SELECT NULLIF("Title", 'N/A') AS "Title", NULLIF("Year", 'N/A') AS "Year", NULLIF("Runtime", 'N/A') AS "Runtime", NULLIF("Director", 'N/A') AS "Director", NULLIF("Country", 'N/A') AS "Country", NULLIF("BoxOffice", 'N/A') AS "BoxOffice", NULLIF("imdbRating", 'N/A') AS "imdbRating", NULLIF("imdbVotes", 'N/A') AS "imdbVotes", NULLIF("imdbID", 'N/A') AS "imdbID", NULLIF("Language", 'N/A') AS "Language" FROM {{explode_detail_batches}})
