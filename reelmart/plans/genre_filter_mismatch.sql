-- (id, genero) pairs passing the substring test but not the token test.
SELECT id, genero, COUNT(*) AS rows FROM {{_credit_fields}}
WHERE (contains(genero, 'Sci-Fi') OR contains(genero, 'Fantasy')) AND NOT list_has_any(string_split(genero, ','), ['Fantasy', 'Sci-Fi'])
GROUP BY id, genero
