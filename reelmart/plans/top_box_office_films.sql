-- The hundred highest-grossing box-office fact rows.
SELECT CAST(row_number() OVER (ORDER BY "BoxOffice" DESC, "imdbID", "Title", "Year", "Runtime", "Country", "Language") AS INTEGER) AS rank,
       "imdbID", "Title", "Year", "BoxOffice"
FROM {{_box_office_rows}}
QUALIFY rank <= 100
