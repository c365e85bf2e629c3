-- One row per title id, title and list element (split on ', ').
SELECT "imdbID", "Title", UNNEST(string_split("Language", ', ')) AS "Language"
FROM {{trusted_details}} WHERE "Title" IS NOT NULL AND "Language" IS NOT NULL AND "imdbID" IS NOT NULL
