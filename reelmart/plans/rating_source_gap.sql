-- Credits mean rating against the details rating per film.
WITH c AS (
  SELECT num, AVG(DISTINCT "notaMedia") AS credits_rating
  FROM (SELECT TRY_CAST(NULLIF(regexp_replace(id, '[^0-9]', '', 'g'), '') AS INTEGER) AS num, "notaMedia" FROM {{trusted_credits}})
  WHERE num IS NOT NULL AND "notaMedia" IS NOT NULL GROUP BY num
),
d AS (
  SELECT "imdbID", AVG(DISTINCT CAST("imdbRating" AS DOUBLE)) AS details_rating
  FROM {{trusted_details}} WHERE "imdbID" IS NOT NULL AND "imdbRating" IS NOT NULL GROUP BY "imdbID"
)
SELECT d."imdbID", c.credits_rating, d.details_rating, d.details_rating - c.credits_rating AS gap
FROM d JOIN c ON c.num = d."imdbID"
