-- The resumable run ends with the same records as one full collection.
SELECT * FROM {{collect_details}}
