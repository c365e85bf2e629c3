-- One row per title and list element (split on ', ').
SELECT "Title", UNNEST(string_split("Country", ', ')) AS "Country"
FROM {{trusted_details}} WHERE "Title" IS NOT NULL AND "Country" IS NOT NULL
