-- Row counts of the eight published tables.
SELECT 'trusted_credits' AS table_name, (SELECT COUNT(*) FROM {{trusted_credits}}) AS rows
UNION ALL SELECT 'trusted_details', (SELECT COUNT(*) FROM {{trusted_details}})
UNION ALL SELECT 'box_office_fact', (SELECT COUNT(*) FROM {{box_office_fact}})
UNION ALL SELECT 'box_office_director_dim', (SELECT COUNT(*) FROM {{box_office_director_dim}})
UNION ALL SELECT 'ratings_fact', (SELECT COUNT(*) FROM {{ratings_fact}})
UNION ALL SELECT 'ratings_director_dim', (SELECT COUNT(*) FROM {{ratings_director_dim}})
UNION ALL SELECT 'country_bridge', (SELECT COUNT(*) FROM {{country_bridge}})
UNION ALL SELECT 'language_bridge', (SELECT COUNT(*) FROM {{language_bridge}})
