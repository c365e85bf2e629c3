-- One row per title id, title and list element (split on ', ').
SELECT "imdbID", "Title", UNNEST(string_split("Country", ', ')) AS "Country"
FROM {{trusted_details}} WHERE "Title" IS NOT NULL AND "Country" IS NOT NULL AND "imdbID" IS NOT NULL
