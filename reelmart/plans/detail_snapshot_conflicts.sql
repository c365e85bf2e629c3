-- Title ids with several trusted rows and the columns that disagree.
WITH g AS (
  SELECT "imdbID", COUNT(*) AS versions, MIN("imdbVotes") AS min_votes, MAX("imdbVotes") AS max_votes,
    COUNT(DISTINCT ROW("Title" IS NULL, "Title")) AS d_Title,
    COUNT(DISTINCT ROW("Year" IS NULL, "Year")) AS d_Year,
    COUNT(DISTINCT ROW("Runtime" IS NULL, "Runtime")) AS d_Runtime,
    COUNT(DISTINCT ROW("Director" IS NULL, "Director")) AS d_Director,
    COUNT(DISTINCT ROW("Country" IS NULL, "Country")) AS d_Country,
    COUNT(DISTINCT ROW("BoxOffice" IS NULL, "BoxOffice")) AS d_BoxOffice,
    COUNT(DISTINCT ROW("imdbRating" IS NULL, "imdbRating")) AS d_imdbRating,
    COUNT(DISTINCT ROW("imdbVotes" IS NULL, "imdbVotes")) AS d_imdbVotes,
    COUNT(DISTINCT ROW("Language" IS NULL, "Language")) AS d_Language
  FROM {{trusted_details}} WHERE "imdbID" IS NOT NULL GROUP BY "imdbID"
)
SELECT "imdbID", versions, min_votes, max_votes,
  list_filter([CASE WHEN d_BoxOffice > 1 THEN 'BoxOffice' END, CASE WHEN d_Country > 1 THEN 'Country' END, CASE WHEN d_Director > 1 THEN 'Director' END, CASE WHEN d_Language > 1 THEN 'Language' END, CASE WHEN d_Runtime > 1 THEN 'Runtime' END, CASE WHEN d_Title > 1 THEN 'Title' END, CASE WHEN d_Year > 1 THEN 'Year' END, CASE WHEN d_imdbRating > 1 THEN 'imdbRating' END, CASE WHEN d_imdbVotes > 1 THEN 'imdbVotes' END], lambda x: x IS NOT NULL) AS differing
FROM g WHERE versions >= 2
