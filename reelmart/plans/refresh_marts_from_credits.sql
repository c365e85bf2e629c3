-- Every candidate film and what its latest valid answer adds to the marts.
WITH latest AS (
  SELECT * FROM {{_typed_answers}}
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT id, request_key IS NOT NULL AS found, "imdbID",
  "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL AND "BoxOffice" IS NOT NULL AND "imdbID" IS NOT NULL AND "Language" IS NOT NULL AS in_box_office,
  "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL AND "imdbID" IS NOT NULL AND "Language" IS NOT NULL AND "imdbRating" IS NOT NULL AND "imdbVotes" IS NOT NULL AS in_ratings,
  CASE WHEN "Title" IS NOT NULL AND "Country" IS NOT NULL THEN len(string_split("Country", ', ')) ELSE 0 END AS countries,
  CASE WHEN "Title" IS NOT NULL AND "Language" IS NOT NULL THEN len(string_split("Language", ', ')) ELSE 0 END AS languages
FROM {{candidate_film_ids}} LEFT JOIN latest
  ON regexp_replace(id, '^\s+|\s+$', '', 'g') = request_key AND request_key <> ''
WHERE id IS NOT NULL
