-- The streamed table ends equal to trusted credits.
SELECT * FROM {{trusted_credits}}
