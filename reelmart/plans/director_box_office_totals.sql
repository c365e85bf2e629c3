-- Films, fact rows and box office per box-office director member.
SELECT d."DirectorId", d."Director", COUNT(DISTINCT f."imdbID") AS films, COUNT(*) AS fact_rows,
       CAST(SUM(f."BoxOffice") AS BIGINT) AS total_box_office, CAST(MAX(f."BoxOffice") AS BIGINT) AS max_box_office
FROM {{box_office_fact}} f JOIN {{box_office_director_dim}} d ON f."DirectorId" = d."DirectorId"
GROUP BY d."DirectorId", d."Director"
