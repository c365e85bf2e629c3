-- Per export file: data lines, wrong widths, repeated lines, unreadable numbers.
WITH d AS (SELECT * FROM {{_credit_fields}}),
per AS (
  SELECT file_name, COUNT(*) AS data_lines, COUNT(*) FILTER (WHERE width < 15) AS short_lines,
         COUNT(*) FILTER (WHERE width > 15) AS long_lines, COUNT(DISTINCT text) AS distinct_texts,
         COUNT(*) FILTER (WHERE ("anoLancamento" IS NOT NULL AND "anoLancamento" <> '\N' AND (CASE WHEN regexp_full_match(trim("anoLancamento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoLancamento") AS INTEGER) END) IS NULL) OR ("tempoMinutos" IS NOT NULL AND "tempoMinutos" <> '\N' AND (CASE WHEN regexp_full_match(trim("tempoMinutos"), '[+-]?[0-9]+') THEN TRY_CAST(trim("tempoMinutos") AS INTEGER) END) IS NULL) OR ("numeroVotos" IS NOT NULL AND "numeroVotos" <> '\N' AND (CASE WHEN regexp_full_match(trim("numeroVotos"), '[+-]?[0-9]+') THEN TRY_CAST(trim("numeroVotos") AS INTEGER) END) IS NULL) OR ("anoNascimento" IS NOT NULL AND "anoNascimento" <> '\N' AND (CASE WHEN regexp_full_match(trim("anoNascimento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoNascimento") AS INTEGER) END) IS NULL) OR ("anoFalecimento" IS NOT NULL AND "anoFalecimento" <> '\N' AND (CASE WHEN regexp_full_match(trim("anoFalecimento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoFalecimento") AS INTEGER) END) IS NULL) OR ("notaMedia" IS NOT NULL AND "notaMedia" <> '\N' AND (CASE WHEN regexp_full_match(trim("notaMedia"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim("notaMedia") AS DOUBLE) END) IS NULL)) AS bad_number_lines
  FROM d GROUP BY file_name
),
files AS (SELECT DISTINCT file_name FROM credit_lines)
SELECT f.file_name, COALESCE(data_lines, 0) AS data_lines, COALESCE(short_lines, 0) AS short_lines,
       COALESCE(long_lines, 0) AS long_lines, COALESCE(data_lines - distinct_texts, 0) AS duplicate_lines,
       COALESCE(bad_number_lines, 0) AS bad_number_lines
FROM files f LEFT JOIN per p ON f.file_name = p.file_name
