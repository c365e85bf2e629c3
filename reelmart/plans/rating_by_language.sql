-- Mean and vote-weighted rating per distinct language element of each ratings row.
SELECT language, COUNT(*) AS fact_rows, AVG(CAST("imdbRating" AS DOUBLE)) AS mean_rating,
       CAST(SUM("imdbVotes") AS BIGINT) AS total_votes,
       CASE WHEN SUM("imdbVotes") <> 0 THEN SUM(CAST("imdbRating" AS DOUBLE) * "imdbVotes") / SUM("imdbVotes") END AS weighted_rating
FROM (SELECT "imdbRating", "imdbVotes", UNNEST(list_distinct(string_split("Language", ', '))) AS language FROM {{_ratings_rows}})
GROUP BY language
