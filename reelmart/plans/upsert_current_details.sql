-- Newest valid answer per cleaned title id, cleaned like trusted details.
SELECT "imdbID", response_id, fetched_at, "Title", "Year", "Runtime", "Director", "Country", "BoxOffice", "imdbRating", "imdbVotes", "Language"
FROM {{_typed_answers}} WHERE "imdbID" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "imdbID" ORDER BY fetched_at DESC, response_id DESC) = 1
