-- The star's rows with the director swapped for its surrogate id.
SELECT r."Title", r."Year", r."Runtime", r."Country", r."BoxOffice", r."imdbRating", r."imdbVotes", r."imdbID", r."Language", d."DirectorId"
FROM {{_complete_rows}} r JOIN {{complete_director_dim}} d ON r."Director" = d."Director"
