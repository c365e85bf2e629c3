-- Distinct ids of rows tagged exactly Fantasy or Sci-Fi.
SELECT DISTINCT id FROM {{_credit_fields}} WHERE genero IS NOT NULL AND list_has_any(string_split(genero, ','), ['Fantasy', 'Sci-Fi'])
