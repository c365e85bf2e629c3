-- Films, rows, mean and vote-weighted rating per ratings director member.
SELECT d."DirectorId", d."Director", COUNT(DISTINCT f."imdbID") AS films, COUNT(*) AS fact_rows,
       AVG(CAST(f."imdbRating" AS DOUBLE)) AS mean_rating, CAST(SUM(f."imdbVotes") AS BIGINT) AS total_votes,
       CASE WHEN SUM(f."imdbVotes") <> 0
            THEN SUM(CAST(f."imdbRating" AS DOUBLE) * f."imdbVotes") / SUM(f."imdbVotes") END AS weighted_rating
FROM {{ratings_fact}} f JOIN {{ratings_director_dim}} d ON f."DirectorId" = d."DirectorId"
GROUP BY d."DirectorId", d."Director"
