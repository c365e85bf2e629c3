-- Candidate ids with the landing time of the first file where each passes.
SELECT id, MIN(landed_at) AS first_seen FROM {{_credit_fields}}
WHERE genero IS NOT NULL AND list_has_any(string_split(genero, ','), ['Fantasy', 'Sci-Fi']) GROUP BY id
