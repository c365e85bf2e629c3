-- Films per genre, decade and country; null stands for all.
WITH tagged AS (
  SELECT DISTINCT TRY_CAST(nullif(regexp_replace(id, '[^0-9]', '', 'g'), '') AS INTEGER) AS "imdbID", g AS genre
  FROM {{_credit_fields}}, (VALUES ('Fantasy'), ('Sci-Fi')) AS t(g) WHERE list_contains(string_split(genero, ','), g)
),
cells AS (
  SELECT DISTINCT d."imdbID", genre, CAST(floor("Year" / 10.0) * 10 AS INTEGER) AS decade, made_in AS country, "BoxOffice", "imdbRating"
  FROM {{upsert_current_details}} d JOIN tagged t ON t."imdbID" = d."imdbID", UNNEST(string_split("Country", ', ')) AS c(made_in) WHERE "Year" IS NOT NULL
),
counted AS (
  SELECT DISTINCT "imdbID", "BoxOffice", "imdbRating", CASE WHEN a THEN NULL ELSE genre END AS genre, CASE WHEN b THEN NULL ELSE decade END AS decade, CASE WHEN c THEN NULL ELSE country END AS country
  FROM cells, (VALUES (true), (false)) AS x(a), (VALUES (true), (false)) AS y(b), (VALUES (true), (false)) AS z(c)
)
SELECT genre, decade, country, count(*) AS films, CAST(sum("BoxOffice") AS BIGINT) AS total_box_office, avg(CAST("imdbRating" AS DOUBLE)) AS mean_rating
FROM counted GROUP BY genre, decade, country
