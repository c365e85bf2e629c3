-- The fact rows of each star with their directors, numbered in one order.
SELECT 'box_office' AS star, row_number() OVER (ORDER BY f."imdbID", f."Title", f."Year", f."Runtime", f."Country", f."Language", f."DirectorId", f."BoxOffice") AS position,
  f."imdbID", f."Title", f."Year", f."Runtime", f."Country", f."Language", f."DirectorId", d."Director", f."BoxOffice", CAST(NULL AS FLOAT) AS "imdbRating", CAST(NULL AS INTEGER) AS "imdbVotes"
FROM {{box_office_fact}} f JOIN {{box_office_director_dim}} d ON f."DirectorId" = d."DirectorId"
UNION ALL
SELECT 'ratings' AS star, row_number() OVER (ORDER BY f."imdbID", f."Title", f."Year", f."Runtime", f."Country", f."Language", f."DirectorId", f."imdbRating", f."imdbVotes") AS position,
  f."imdbID", f."Title", f."Year", f."Runtime", f."Country", f."Language", f."DirectorId", d."Director", CAST(NULL AS BIGINT) AS "BoxOffice", f."imdbRating", f."imdbVotes"
FROM {{ratings_fact}} f JOIN {{ratings_director_dim}} d ON f."DirectorId" = d."DirectorId"
UNION ALL
SELECT 'complete' AS star, row_number() OVER (ORDER BY f."imdbID", f."Title", f."Year", f."Runtime", f."Country", f."Language", f."DirectorId", f."BoxOffice", f."imdbRating", f."imdbVotes") AS position,
  f."imdbID", f."Title", f."Year", f."Runtime", f."Country", f."Language", f."DirectorId", d."Director", f."BoxOffice", f."imdbRating", f."imdbVotes"
FROM {{complete_fact}} f JOIN {{complete_director_dim}} d ON f."DirectorId" = d."DirectorId"
