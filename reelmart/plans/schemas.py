"""Film-catalogue names and typing specs. Column names of the film data appear
here and in the job modules of this package only."""

from __future__ import annotations

from reelmart.functions.numbers import (
    digits_to_integer, lenient_integer, plain_decimal, plain_integer, to_float32,
)

# The fifteen columns of the credits export, in file order (the misspelt
# "tituloPincipal" is the export's own header name).
CREDIT_COLUMNS = [
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero",
    "notaMedia", "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento",
    "anoFalecimento", "profissao", "titulosMaisConhecidos",
]
# The series export has the last year after the first.
SERIES_COLUMNS = [*CREDIT_COLUMNS[:4], "anoTermino", *CREDIT_COLUMNS[4:]]
CREDIT_INT_COLUMNS = ["anoLancamento", "tempoMinutos", "numeroVotos", "anoNascimento", "anoFalecimento"]
CREDIT_DOUBLE_COLUMNS = ["notaMedia"]
CREDIT_NUMERIC_COLUMNS = ["anoLancamento", "tempoMinutos", "notaMedia", "numeroVotos",
                          "anoNascimento", "anoFalecimento"]
CREDIT_TYPING = {
    **{c: (lambda col: plain_integer(col, "int")) for c in CREDIT_INT_COLUMNS},
    **{c: (lambda col: plain_decimal(col, "double")) for c in CREDIT_DOUBLE_COLUMNS},
}
CREDIT_SEPARATOR = "|"
GENRE_SEPARATOR = ","
# Genres that make a film a candidate: Fantasy and Science Fiction.
CANDIDATE_GENRES = ["Sci-Fi", "Fantasy"]

# The ten detail fields kept from each title-detail record, in output order.
DETAIL_FIELDS = [
    "Title", "Year", "Runtime", "Director", "Country", "BoxOffice", "imdbRating", "imdbVotes",
    "imdbID", "Language",
]
NARROW_DETAIL_FIELDS = DETAIL_FIELDS[:6]
DETAIL_SENTINEL = "N/A"
DETAIL_NUMERIC_COLUMNS = ["Year", "Runtime", "BoxOffice", "imdbRating", "imdbVotes", "imdbID"]


def detail_typing(box_office_type: str = "bigint") -> dict:
    """How each detail field is typed. Runtime, BoxOffice, imdbVotes and imdbID
    keep only their digits first; Year takes the integer part of a decimal;
    imdbRating is a 32-bit float. ``box_office_type='int'`` gives the 32-bit
    box office of tables published before the widening: amounts above 2^31-1 become null."""
    return {
        "Year": lambda c: lenient_integer(c, "int"),
        "Runtime": lambda c: digits_to_integer(c, "int"),
        "BoxOffice": lambda c: digits_to_integer(c, box_office_type),
        "imdbRating": to_float32,
        "imdbVotes": lambda c: digits_to_integer(c, "int"),
        "imdbID": lambda c: digits_to_integer(c, "int"),
    }


# Raw-zone layout of landed detail batch files.
DETAIL_BATCH_PREFIX = "raw/omdb/json"
MAX_BATCH_RECORDS = 100

# Output columns of the three stars and the columns each requires to be non-null.
STAR_KEY = "Director"
STAR_ID = "DirectorId"
STARS = {
    "box_office": {
        "required": ["Title", "Year", "Runtime", "Director", "Country", "BoxOffice", "imdbID", "Language"],
        "fact": ["Title", "Year", "Runtime", "Country", "BoxOffice", "imdbID", "Language"],
    },
    "ratings": {
        "required": ["Title", "Year", "Runtime", "Director", "Country", "imdbID", "Language",
                     "imdbRating", "imdbVotes"],
        "fact": ["Title", "Year", "Runtime", "Country", "imdbRating", "imdbVotes", "imdbID", "Language"],
    },
    "complete": {
        "required": DETAIL_FIELDS,
        "fact": ["Title", "Year", "Runtime", "Country", "BoxOffice", "imdbRating", "imdbVotes",
                 "imdbID", "Language"],
    },
}
LIST_SEPARATOR = ", "

# Listing pages: genre ids 14 (Fantasy) and 878 (Science Fiction), and the page
# caps of the scheduled run (3) and of the local run (6).
LISTING_GENRES = [14, 878]
LISTING_PAGE_CAP = 3
LOCAL_LISTING_GENRES = [14]
LOCAL_LISTING_PAGE_CAP = 6

# Consecutive key-list slice size of one detail collection run, and the slice the
# scheduled run takes by default.
COLLECTION_SLICE = 2303
DEFAULT_SLICE = (12000, 14303)
