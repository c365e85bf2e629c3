-- Exact counts (the approximate count is compared within its error bound).
SELECT COUNT(DISTINCT id) FILTER (WHERE genero IS NOT NULL AND list_has_any(string_split(genero, ','), ['Fantasy', 'Sci-Fi'])) AS candidate_ids,
       COUNT(*) FILTER (WHERE genero IS NOT NULL AND list_has_any(string_split(genero, ','), ['Fantasy', 'Sci-Fi'])) AS passing_rows, COUNT(*) AS data_rows
FROM {{_credit_fields}}
