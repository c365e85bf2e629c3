-- One row per title number, each value from the best source that has it.
WITH series AS (
  SELECT CASE WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN NULLIF(f[1][2:length(f[1])-1], '') ELSE NULLIF(f[1], '') END AS "id", CASE WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN NULLIF(f[2][2:length(f[2])-1], '') ELSE NULLIF(f[2], '') END AS "tituloPincipal", CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN NULLIF(f[4][2:length(f[4])-1], '') ELSE NULLIF(f[4], '') END AS "anoLancamento", CASE WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN NULLIF(f[6][2:length(f[6])-1], '') ELSE NULLIF(f[6], '') END AS "tempoMinutos"
  FROM (SELECT regexp_extract_all(regexp_replace(line, '\r$', '') || '|', '("[^"]*"|[^|]*)\|', 1) AS f FROM series_lines WHERE line_no <> 1)
),
titles AS (
  SELECT 0 AS source, "imdbID" AS number, "Title" AS title, "Year" AS year, "Runtime" AS runtime FROM {{upsert_current_details}}
  UNION ALL SELECT 1, TRY_CAST(nullif(regexp_replace(id, '[^0-9]', '', 'g'), '') AS INTEGER), "tituloPincipal", "anoLancamento", "tempoMinutos" FROM {{parse_credit_lines}}
  UNION ALL SELECT 2, TRY_CAST(nullif(regexp_replace(id, '[^0-9]', '', 'g'), '') AS INTEGER), "tituloPincipal", CASE WHEN regexp_full_match(trim("anoLancamento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoLancamento") AS INTEGER) END, CASE WHEN regexp_full_match(trim("tempoMinutos"), '[+-]?[0-9]+') THEN TRY_CAST(trim("tempoMinutos") AS INTEGER) END FROM series
  UNION ALL SELECT 3, TRY_CAST(nullif(regexp_replace(imdb_id, '[^0-9]', '', 'g'), '') AS INTEGER), title, TRY_CAST(nullif(regexp_extract(release_date, '^[0-9]{4}'), '') AS INTEGER), NULL FROM {{_resolved_rows}}
),
named AS (SELECT number, title FROM titles WHERE number IS NOT NULL AND title NOT IN ('', '\N') GROUP BY number, source, title
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY source, count(*) DESC, title) = 1),
dated AS (SELECT number, year FROM titles WHERE number IS NOT NULL AND year IS NOT NULL GROUP BY number, source, year
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY source, count(*) DESC, year) = 1),
timed AS (SELECT number, runtime FROM titles WHERE number IS NOT NULL AND runtime IS NOT NULL GROUP BY number, source, runtime
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY source, count(*) DESC, runtime) = 1)
SELECT number, list_transform(list_sort(list(DISTINCT source)), lambda s: ['details', 'films', 'series', 'listing'][s + 1]) AS sources, any_value(n.title) AS title, any_value(d.year) AS year, any_value(t.runtime) AS runtime
FROM titles LEFT JOIN named n USING (number) LEFT JOIN dated d USING (number) LEFT JOIN timed t USING (number)
WHERE number IS NOT NULL GROUP BY number
