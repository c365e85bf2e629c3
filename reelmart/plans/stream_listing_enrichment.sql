-- The streamed records end equal to the batch listing records.
SELECT * FROM {{enrich_genre_listing}}
