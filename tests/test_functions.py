"""Edge cases of the column expressions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from reelmart.functions.numbers import digits_to_integer, lenient_integer, plain_decimal, plain_integer, to_float32
from reelmart.functions.text import drop_trailing_cr, is_true_flag, null_if, split_list, strip_whitespace, year_prefix
from reelmart.functions.dates import path_run_date, utc_date
from reelmart.operators.cleaning import contains_any, has_token
from reelmart.operators.enrichment import response_outcome
from reelmart.plans.credits import typed_credits_frame
from reelmart.plans.details import batch_file_report_frame, clean_details_frame, explode_batches_frame


@pytest.fixture(autouse=True, params=["ansi", "legacy"])
def ansi_mode(request, spark):
    """Every edge case runs with ANSI mode on and off."""
    spark.conf.set("spark.sql.ansi.enabled", "true" if request.param == "ansi" else "false")
    yield request.param
    spark.conf.unset("spark.sql.ansi.enabled")


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_digit_stripping_and_integer_reads(spark):
    df = one_column(spark, ["N/A", "", None, "1 h 30 min", "$1,234.50", "-5", "$2,500,000,000"])
    rows = df.select(digits_to_integer("v", "int").alias("i"), digits_to_integer("v", "bigint").alias("b")).collect()
    assert [r.i for r in rows] == [None, None, None, 130, 123450, 5, None]
    assert rows[-1].b == 2_500_000_000


def test_lenient_integer_part(spark):
    df = one_column(spark, ["2011–2014", "1e3", "7.9", "  42  ", "+7", "-3.5", "99999999999", "7."])
    assert [r[0] for r in df.select(lenient_integer("v")).collect()] == [None, None, 7, 42, 7, -3, None, None]


def test_sentinel_is_exact(spark):
    df = one_column(spark, ["N/A", "n/a", "N/A, France", None])
    assert [r[0] for r in df.select(null_if("v")).collect()] == [None, "n/a", "N/A, France", None]


def test_year_prefix_keeps_empty_and_null(spark):
    df = one_column(spark, ["2009-12-18", "", None])
    assert [r[0] for r in df.select(year_prefix("v")).collect()] == ["2009", "", None]


def test_float_reads_only_numbers(spark):
    df = one_column(spark, ["7.9", "NaN", "Infinity", "abc", "1e1", None])
    got = [r[0] for r in df.select(to_float32("v")).collect()]
    assert got[0] == F_float(7.9) and got[1:4] == [None, None, None] and got[4] == 10.0 and got[5] is None


def F_float(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_plain_numbers_for_credits(spark):
    df = one_column(spark, ["\\N", "7,9", "1,234", " 142 ", "99999999999", "-4"])
    assert [r[0] for r in df.select(plain_integer("v")).collect()] == [None, None, None, 142, None, -4]
    assert [r[0] for r in df.select(plain_decimal("v")).collect()] == [None, None, None, 142.0, 99999999999.0, -4.0]


def test_genre_tests_differ(spark):
    df = one_column(spark, ["Action,Sci-Fi", "Dark Fantasy", "Action, Fantasy", "fantasy", None])
    rows = df.select(contains_any("v", ["Sci-Fi", "Fantasy"]).alias("sub"),
                     has_token("v", ["Sci-Fi", "Fantasy"]).alias("tok")).collect()
    assert [(r.sub, r.tok) for r in rows] == [(True, True), (True, False), (True, False), (False, False), (False, False)]


def test_split_list_is_literal(spark):
    df = one_column(spark, ["A, B", "A,B", "A, A", "", None])
    sizes = [r[0] for r in df.select(F.size(split_list("v", ", "))).collect()]
    assert sizes[:4] == [2, 1, 2, 1]


def test_strip_whitespace_and_cr(spark):
    df = one_column(spark, ["\t tt1 \r", "tt2\r\r", "  ", "a b"])
    assert [r[0] for r in df.select(strip_whitespace("v")).collect()] == ["tt1", "tt2", "", "a b"]
    assert [r[0] for r in df.select(drop_trailing_cr("v")).collect()] == ["\t tt1 ", "tt2\r", "  ", "a b"]


def test_true_flag(spark):
    df = one_column(spark, ["True", "TRUE", "true", "False", None])
    assert [r[0] for r in df.select(is_true_flag("v")).collect()] == [True, True, True, False, False]


def test_response_outcomes(spark):
    # Lookup answers made up for the test, one per outcome.
    bodies = ['{"Response": "True", "Title": "A"}', '{"Response": "TRUE"}', '{"Response": true}',
              '{"Response": "False", "Error": "Movie not found!"}', '{"Title": "x"}', '{"Response": null}',
              "<html>502</html>", '{"Response": "True"', "", "   ", None, "[1, 2]"]
    got = [r[0] for r in one_column(spark, bodies).select(response_outcome("v")).collect()]
    assert got == ["valid", "valid", "valid", "rejected", "no_flag", "no_flag", "not_json", "not_json",
                   "empty", "empty", "empty", "not_json"]


def test_dates(spark):
    df = spark.createDataFrame([("raw/omdb/json/2024/04/19/x.json", dt.datetime(2024, 1, 1, 23, 30)),
                                ("raw/omdb/json/x.json", dt.datetime(2024, 1, 1, 0, 0)),
                                ("raw/omdb/json/2024/02/31/x.json", dt.datetime(2024, 1, 1, 0, 0))],
                               "p string, ts timestamp")
    rows = df.select(path_run_date("p", "raw/omdb/json").alias("d"), utc_date("ts").alias("u")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 4, 19), None, None]
    assert rows[0].u == dt.date(2024, 1, 1)


def test_batch_files_explode_and_report(spark):
    # Batch file contents made up for the test: compact, indented, wrong key case,
    # a stray non-object element, truncated text, an object instead of an array.
    files = [
        ("a.json", '[{"Title": "A", "Year": "2001", "imdbRating": 7.5, "Director": null}, 5, {"title": "b"}]'),
        ("b.json", '[\n  {\n    "Title": "C"\n  }\n]'),
        ("c.json", '[{"Title": "D"'),
        ("d.json", '{"Title": "E"}'),
        ("e.json", None),
    ]
    df = spark.createDataFrame([(p, dt.datetime(2024, 1, 1), c) for p, c in files],
                               "file_path string, landed_at timestamp, content string")
    rows = explode_batches_frame(df).orderBy("file_path", "element").collect()
    assert [(r.file_path, r.element, r.Title) for r in rows] == [("a.json", 0, "A"), ("a.json", 2, None), ("b.json", 0, "C")]
    assert rows[0].imdbRating == "7.5" and rows[0].Director is None
    report = {r.file_path: r for r in batch_file_report_frame(df).collect()}
    assert report["a.json"].reason is None and report["a.json"].records == 3 and report["a.json"].objects == 2
    assert report["c.json"].reason == "not_json" and report["d.json"].reason == "not_array"
    assert report["e.json"].reason == "not_json" and report["e.json"].chars == 0


def test_detail_cleaning_collapses_equal_rows(spark):
    cols = "Title string, Year string, Runtime string, Director string, Country string, BoxOffice string, " \
           "imdbRating string, imdbVotes string, imdbID string, Language string"
    rows = [("A", "2001", "90 min", "D", "X", "$5", "7.0", "1,000", "tt0000001", "English"),
            ("A", "2001", "90 min", "D", "X", "$5", "7.0", "1000", "tt0000001", "English"),
            ("A", "2001", "90 min", "D", "X", "$5", "7.0", "2000", "tt0000001", "English")]
    out = clean_details_frame(spark.createDataFrame(rows, cols)).collect()
    assert sorted(r.imdbVotes for r in out) == [1000, 2000]
    assert out[0].imdbID == 1


def test_credit_lines_bind_by_position(spark):
    header = "id|tituloPincipal|tituloOriginal|anoLancamento|tempoMinutos|genero|notaMedia|numeroVotos|" \
             "generoArtista|personagem|nomeArtista|anoNascimento|anoFalecimento|profissao|titulosMaisConhecidos\r"
    # Export lines made up for the test: a quoted field with a separator, a short
    # row, a long row, unreadable numbers and a trailing carriage return.
    lines = [header,
             'tt1|"A | B"|A|2001| 90 |Fantasy|7.5|100|F|\\N|N1|1970|\\N|actor|tt2\r',
             "tt2|Short|S|2002",
             "tt3|L|L|2003|80|Sci-Fi|7,9|1,234|M|C|N3|1980|1990|actor|tt1|extra|more"]
    df = spark.createDataFrame([("f.csv", i + 1, dt.datetime(2024, 1, 1), line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, landed_at timestamp, line string")
    rows = {r.id: r for r in typed_credits_frame(df).collect()}
    assert set(rows) == {"tt1", "tt2", "tt3"}
    assert rows["tt1"].tituloPincipal == "A | B" and rows["tt1"].tempoMinutos == 90
    assert rows["tt1"].personagem == "\\N" and rows["tt1"].anoFalecimento is None
    assert rows["tt1"].titulosMaisConhecidos == "tt2"
    assert rows["tt2"].anoLancamento == 2002 and rows["tt2"].genero is None
    assert rows["tt3"].notaMedia is None and rows["tt3"].numeroVotos is None
    assert rows["tt3"].titulosMaisConhecidos == "tt1"


def test_optional_enrichment_never_borrows_values(spark):
    from reelmart.operators.enrichment import enrich_optional, lookup_by_keys
    # Listed films made up for the test: empty and null ids before and after a matched one.
    rows = [("a", ""), ("b", "tt1"), ("c", None), ("d", ""), ("e", "tt9")]
    listed = spark.createDataFrame(rows, "title string, imdb_id string")
    answers = spark.createDataFrame([("tt1", "Dir One")], "request_key string, director string")
    got = {r.title: r.director for r in enrich_optional(listed, answers, "imdb_id", "request_key",
                                                         ["director"]).collect()}
    assert got == {"a": None, "b": "Dir One", "c": None, "d": None, "e": None}
    keys = spark.createDataFrame([("tt1",), ("tt1",), ("tt9",)], "key string")
    assert lookup_by_keys(keys, answers, "key", "request_key").count() == 2
