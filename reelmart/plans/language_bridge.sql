-- One row per title and list element (split on ', ').
SELECT "Title", UNNEST(string_split("Language", ', ')) AS "Language"
FROM {{trusted_details}} WHERE "Title" IS NOT NULL AND "Language" IS NOT NULL
