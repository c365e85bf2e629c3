SELECT file_name, line_no, landed_at, text, len(f) AS width,
  CASE WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN NULLIF(f[1][2:length(f[1])-1], '') ELSE NULLIF(f[1], '') END AS "id",
  CASE WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN NULLIF(f[2][2:length(f[2])-1], '') ELSE NULLIF(f[2], '') END AS "tituloPincipal",
  CASE WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN NULLIF(f[3][2:length(f[3])-1], '') ELSE NULLIF(f[3], '') END AS "tituloOriginal",
  CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN NULLIF(f[4][2:length(f[4])-1], '') ELSE NULLIF(f[4], '') END AS "anoLancamento",
  CASE WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN NULLIF(f[5][2:length(f[5])-1], '') ELSE NULLIF(f[5], '') END AS "tempoMinutos",
  CASE WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN NULLIF(f[6][2:length(f[6])-1], '') ELSE NULLIF(f[6], '') END AS "genero",
  CASE WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN NULLIF(f[7][2:length(f[7])-1], '') ELSE NULLIF(f[7], '') END AS "notaMedia",
  CASE WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN NULLIF(f[8][2:length(f[8])-1], '') ELSE NULLIF(f[8], '') END AS "numeroVotos",
  CASE WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN NULLIF(f[9][2:length(f[9])-1], '') ELSE NULLIF(f[9], '') END AS "generoArtista",
  CASE WHEN f[10] LIKE '"%"' AND length(f[10]) >= 2 THEN NULLIF(f[10][2:length(f[10])-1], '') ELSE NULLIF(f[10], '') END AS "personagem",
  CASE WHEN f[11] LIKE '"%"' AND length(f[11]) >= 2 THEN NULLIF(f[11][2:length(f[11])-1], '') ELSE NULLIF(f[11], '') END AS "nomeArtista",
  CASE WHEN f[12] LIKE '"%"' AND length(f[12]) >= 2 THEN NULLIF(f[12][2:length(f[12])-1], '') ELSE NULLIF(f[12], '') END AS "anoNascimento",
  CASE WHEN f[13] LIKE '"%"' AND length(f[13]) >= 2 THEN NULLIF(f[13][2:length(f[13])-1], '') ELSE NULLIF(f[13], '') END AS "anoFalecimento",
  CASE WHEN f[14] LIKE '"%"' AND length(f[14]) >= 2 THEN NULLIF(f[14][2:length(f[14])-1], '') ELSE NULLIF(f[14], '') END AS "profissao",
  CASE WHEN f[15] LIKE '"%"' AND length(f[15]) >= 2 THEN NULLIF(f[15][2:length(f[15])-1], '') ELSE NULLIF(f[15], '') END AS "titulosMaisConhecidos"
FROM (
  SELECT file_name, line_no, landed_at, text, regexp_extract_all(text || '|', '("[^"]*"|[^|]*)\|', 1) AS f
  FROM (SELECT file_name, line_no, landed_at,
               CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
        FROM credit_lines WHERE line_no <> 1)
)
