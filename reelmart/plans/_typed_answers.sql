WITH raw AS (
  SELECT response_id, request_key, fetched_at,
    NULLIF(CASE json_type(body, '$."Title"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Title"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Title"') AS VARCHAR) END, 'N/A') AS "Title",
    NULLIF(CASE json_type(body, '$."Year"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Year"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Year"') AS VARCHAR) END, 'N/A') AS "Year",
    NULLIF(CASE json_type(body, '$."Runtime"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Runtime"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Runtime"') AS VARCHAR) END, 'N/A') AS "Runtime",
    NULLIF(CASE json_type(body, '$."Director"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Director"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Director"') AS VARCHAR) END, 'N/A') AS "Director",
    NULLIF(CASE json_type(body, '$."Country"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Country"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Country"') AS VARCHAR) END, 'N/A') AS "Country",
    NULLIF(CASE json_type(body, '$."BoxOffice"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."BoxOffice"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."BoxOffice"') AS VARCHAR) END, 'N/A') AS "BoxOffice",
    NULLIF(CASE json_type(body, '$."imdbRating"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdbRating"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdbRating"') AS VARCHAR) END, 'N/A') AS "imdbRating",
    NULLIF(CASE json_type(body, '$."imdbVotes"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdbVotes"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdbVotes"') AS VARCHAR) END, 'N/A') AS "imdbVotes",
    NULLIF(CASE json_type(body, '$."imdbID"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."imdbID"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."imdbID"') AS VARCHAR) END, 'N/A') AS "imdbID",
    NULLIF(CASE json_type(body, '$."Language"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."Language"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."Language"') AS VARCHAR) END, 'N/A') AS "Language"
  FROM {{_valid_responses}}
),
typed AS (SELECT response_id, request_key, fetched_at, "Title" AS "Title", TRY_CAST(NULLIF(regexp_extract("Year", '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS "Year", TRY_CAST(NULLIF(regexp_replace("Runtime", '[^0-9]', '', 'g'), '') AS INTEGER) AS "Runtime", "Director" AS "Director", "Country" AS "Country", TRY_CAST(NULLIF(regexp_replace("BoxOffice", '[^0-9]', '', 'g'), '') AS BIGINT) AS "BoxOffice", CASE WHEN regexp_matches("imdbRating", '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST("imdbRating" AS FLOAT) END AS "imdbRating", TRY_CAST(NULLIF(regexp_replace("imdbVotes", '[^0-9]', '', 'g'), '') AS INTEGER) AS "imdbVotes", TRY_CAST(NULLIF(regexp_replace("imdbID", '[^0-9]', '', 'g'), '') AS INTEGER) AS "imdbID", "Language" AS "Language" FROM raw)
SELECT * FROM typed
