-- Box-office fact joined back to its director dimension.
SELECT f."imdbID", f."Title", f."Year", d."Director", f."BoxOffice"
FROM {{box_office_fact}} f JOIN {{box_office_director_dim}} d ON f."DirectorId" = d."DirectorId"
