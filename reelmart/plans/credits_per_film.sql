-- Credited rows, distinct artists and titles per film in trusted credits.
SELECT id, COUNT(*) AS credit_rows, COUNT(DISTINCT "nomeArtista") AS artists, COUNT(DISTINCT "tituloPincipal") AS titles
FROM {{trusted_credits}} GROUP BY id
