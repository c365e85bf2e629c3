-- The star's rows with the director swapped for its surrogate id.
SELECT r."Title", r."Year", r."Runtime", r."Country", r."BoxOffice", r."imdbID", r."Language", d."DirectorId"
FROM {{_box_office_rows}} r JOIN {{box_office_director_dim}} d ON r."Director" = d."Director"
