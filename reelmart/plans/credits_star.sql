-- Trusted credits with film and artist replaced by the dense rank of their columns.
SELECT dense_rank() OVER (ORDER BY "id" NULLS FIRST, "tituloPincipal" NULLS FIRST, "tituloOriginal" NULLS FIRST, "anoLancamento" NULLS FIRST, "tempoMinutos" NULLS FIRST, "genero" NULLS FIRST, "notaMedia" NULLS FIRST, "numeroVotos" NULLS FIRST) - 1 AS "FilmId",
  dense_rank() OVER (ORDER BY "nomeArtista" NULLS FIRST, "generoArtista" NULLS FIRST, "anoNascimento" NULLS FIRST, "anoFalecimento" NULLS FIRST, "profissao" NULLS FIRST, "titulosMaisConhecidos" NULLS FIRST) - 1 AS "ArtistId", personagem
FROM {{trusted_credits}}
