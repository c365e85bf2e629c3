-- Directors and artists with two or more common films.
WITH films AS (SELECT DISTINCT "imdbID", "Year", "BoxOffice", member AS director FROM {{upsert_current_details}}, UNNEST(string_split("Director", ', ')) AS d(member) WHERE member <> ''),
artists AS (SELECT DISTINCT TRY_CAST(nullif(regexp_replace(id, '[^0-9]', '', 'g'), '') AS INTEGER) AS "imdbID", "nomeArtista" AS artist FROM {{_credit_fields}} WHERE "nomeArtista" <> '\N')
SELECT director, artist, count(*) AS films, min("Year") AS first_year, max("Year") AS last_year, CAST(sum("BoxOffice") AS BIGINT) AS total_box_office
FROM films JOIN artists USING ("imdbID") GROUP BY director, artist HAVING count(*) >= 2
