-- The streamed table ends equal to trusted details.
SELECT * FROM {{trusted_details}}
