-- Distinct directors of the star's rows, numbered densely from 0 in code point order.
SELECT "Director", CAST(row_number() OVER (ORDER BY "Director") - 1 AS BIGINT) AS "DirectorId"
FROM (SELECT DISTINCT "Director" FROM {{_box_office_rows}})
