-- Rows, films, total and largest box office per release year of the box-office fact.
SELECT "Year", COUNT(*) AS fact_rows, COUNT(DISTINCT "imdbID") AS films,
       CAST(SUM("BoxOffice") AS BIGINT) AS total_box_office, CAST(MAX("BoxOffice") AS BIGINT) AS max_box_office
FROM {{_box_office_rows}}
GROUP BY "Year"
