SELECT * FROM {{trusted_details}} WHERE "Title" IS NOT NULL AND "Year" IS NOT NULL AND "Runtime" IS NOT NULL AND "Director" IS NOT NULL AND "Country" IS NOT NULL AND "BoxOffice" IS NOT NULL AND "imdbID" IS NOT NULL AND "Language" IS NOT NULL
