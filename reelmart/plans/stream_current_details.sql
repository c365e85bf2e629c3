-- The streamed table ends equal to the batch upsert.
SELECT * FROM {{upsert_current_details}}
