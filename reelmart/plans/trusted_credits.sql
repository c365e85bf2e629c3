-- Fantasy or Sci-Fi credits rows (substring test), typed, exact duplicates removed.
SELECT DISTINCT "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero", "notaMedia", "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento", "anoFalecimento", "profissao", "titulosMaisConhecidos"
FROM {{parse_credit_lines}}
WHERE contains(genero, 'Sci-Fi') OR contains(genero, 'Fantasy')
