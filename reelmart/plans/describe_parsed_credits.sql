-- Summary statistics of every typed credits column before filtering and dedup.
WITH t AS (SELECT * FROM {{parse_credit_lines}})
SELECT 'id' AS column_name, COUNT("id") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("id") AS min, MAX("id") AS max FROM t
UNION ALL
SELECT 'tituloPincipal' AS column_name, COUNT("tituloPincipal") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("tituloPincipal") AS min, MAX("tituloPincipal") AS max FROM t
UNION ALL
SELECT 'tituloOriginal' AS column_name, COUNT("tituloOriginal") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("tituloOriginal") AS min, MAX("tituloOriginal") AS max FROM t
UNION ALL
SELECT 'anoLancamento' AS column_name, COUNT("anoLancamento") AS count, AVG(CAST("anoLancamento" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("anoLancamento" AS DOUBLE)) AS stddev, CAST(MIN("anoLancamento") AS VARCHAR) AS min, CAST(MAX("anoLancamento") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'tempoMinutos' AS column_name, COUNT("tempoMinutos") AS count, AVG(CAST("tempoMinutos" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("tempoMinutos" AS DOUBLE)) AS stddev, CAST(MIN("tempoMinutos") AS VARCHAR) AS min, CAST(MAX("tempoMinutos") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'genero' AS column_name, COUNT("genero") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("genero") AS min, MAX("genero") AS max FROM t
UNION ALL
SELECT 'notaMedia' AS column_name, COUNT("notaMedia") AS count, AVG(CAST("notaMedia" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("notaMedia" AS DOUBLE)) AS stddev, CAST(MIN("notaMedia") AS VARCHAR) AS min, CAST(MAX("notaMedia") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'numeroVotos' AS column_name, COUNT("numeroVotos") AS count, AVG(CAST("numeroVotos" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("numeroVotos" AS DOUBLE)) AS stddev, CAST(MIN("numeroVotos") AS VARCHAR) AS min, CAST(MAX("numeroVotos") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'generoArtista' AS column_name, COUNT("generoArtista") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("generoArtista") AS min, MAX("generoArtista") AS max FROM t
UNION ALL
SELECT 'personagem' AS column_name, COUNT("personagem") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("personagem") AS min, MAX("personagem") AS max FROM t
UNION ALL
SELECT 'nomeArtista' AS column_name, COUNT("nomeArtista") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("nomeArtista") AS min, MAX("nomeArtista") AS max FROM t
UNION ALL
SELECT 'anoNascimento' AS column_name, COUNT("anoNascimento") AS count, AVG(CAST("anoNascimento" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("anoNascimento" AS DOUBLE)) AS stddev, CAST(MIN("anoNascimento") AS VARCHAR) AS min, CAST(MAX("anoNascimento") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'anoFalecimento' AS column_name, COUNT("anoFalecimento") AS count, AVG(CAST("anoFalecimento" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST("anoFalecimento" AS DOUBLE)) AS stddev, CAST(MIN("anoFalecimento") AS VARCHAR) AS min, CAST(MAX("anoFalecimento") AS VARCHAR) AS max FROM t
UNION ALL
SELECT 'profissao' AS column_name, COUNT("profissao") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("profissao") AS min, MAX("profissao") AS max FROM t
UNION ALL
SELECT 'titulosMaisConhecidos' AS column_name, COUNT("titulosMaisConhecidos") AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, MIN("titulosMaisConhecidos") AS min, MAX("titulosMaisConhecidos") AS max FROM t
