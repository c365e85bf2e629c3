-- Data lines typed by position to the fifteen credits columns.
SELECT file_name, line_no,
  "id" AS "id",
  "tituloPincipal" AS "tituloPincipal",
  "tituloOriginal" AS "tituloOriginal",
  CASE WHEN regexp_full_match(trim("anoLancamento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoLancamento") AS INTEGER) END AS "anoLancamento",
  CASE WHEN regexp_full_match(trim("tempoMinutos"), '[+-]?[0-9]+') THEN TRY_CAST(trim("tempoMinutos") AS INTEGER) END AS "tempoMinutos",
  "genero" AS "genero",
  CASE WHEN regexp_full_match(trim("notaMedia"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim("notaMedia") AS DOUBLE) END AS "notaMedia",
  CASE WHEN regexp_full_match(trim("numeroVotos"), '[+-]?[0-9]+') THEN TRY_CAST(trim("numeroVotos") AS INTEGER) END AS "numeroVotos",
  "generoArtista" AS "generoArtista",
  "personagem" AS "personagem",
  "nomeArtista" AS "nomeArtista",
  CASE WHEN regexp_full_match(trim("anoNascimento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoNascimento") AS INTEGER) END AS "anoNascimento",
  CASE WHEN regexp_full_match(trim("anoFalecimento"), '[+-]?[0-9]+') THEN TRY_CAST(trim("anoFalecimento") AS INTEGER) END AS "anoFalecimento",
  "profissao" AS "profissao",
  "titulosMaisConhecidos" AS "titulosMaisConhecidos"
FROM {{_credit_fields}}
