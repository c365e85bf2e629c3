-- Box-office totals per distinct country element of each fact row.
SELECT country, COUNT(*) AS fact_rows, CAST(SUM("BoxOffice") AS BIGINT) AS total_box_office,
       CAST(MAX("BoxOffice") AS BIGINT) AS max_box_office
FROM (SELECT "BoxOffice", UNNEST(list_distinct(string_split("Country", ', '))) AS country FROM {{_box_office_rows}})
GROUP BY country
