-- Credited artists of each detailed film, matched by title number.
SELECT DISTINCT d."imdbID", d."Title", c."nomeArtista", c."personagem", c."profissao"
FROM {{trusted_details}} d
JOIN (SELECT TRY_CAST(NULLIF(regexp_replace(id, '[^0-9]', '', 'g'), '') AS INTEGER) AS num, * FROM {{trusted_credits}}) c
  ON c.num = d."imdbID"
