"""Lines, bodies and numbers that are easy to misread, with their results written by hand."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelmart.functions.json import field_text, parse_json_text
from reelmart.functions.numbers import number_text, plain_decimal, to_float32
from reelmart.operators.enrichment import with_payload
from reelmart.plans.credits import candidate_ids_frame
from reelmart.plans.details import batch_file_report_frame, explode_batches_frame
from reelmart.plans.published import land_series_export
from reelmart.sources.json_batches import explode_json_arrays
from reelmart.sources.delimited import field_count, parse_delimited, scan_delimited
from reelmart.sources.tables import files_fingerprint


def texts(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")


@pytest.mark.parametrize("line, fields, width", [
    ('a|"b|c"|d', ["a", "b|c", "d"], 3),
    ('a|"b|c', ["a", '"b', "c"], 3),  # never closed
    ('a|"b\\"|c', ["a", "b\\", "c"], 3),
    ("a||", ["a", None, None], 3),
    ("a", ["a", None, None], 1),
    ("a|b|c|d", ["a", "b", "c"], 4)])
def test_fields_are_split_and_counted_alike(spark, line, fields, width):
    row = texts(spark, line).select(parse_delimited("v", ["x", "y", "z"]).alias("f"), field_count("v").alias("n")).first()
    assert (list(row.f), row.n) == (fields, width)


def test_an_open_quote_does_not_lose_a_film(spark):
    lines = spark.createDataFrame([("f", 2, 'tt2|"abc|x|2001|90|Fantasy|7.1|5')], "file_name string, line_no long, line string")
    assert [r.id for r in candidate_ids_frame(lines).collect()] == ["tt2"]


def test_json_text_is_one_whole_value(spark):
    # Bodies made up for the test.
    bodies = ['{"a":"1"}', ' {"a":"1","a":"2"} ', '{"a":"1"} junk', '{"a":"1"}] junk', '{"a":"1"},{"a":"2"}', "", None]
    found = texts(spark, *bodies).select(field_text(parse_json_text("v"), "a")).collect()
    assert [r[0] for r in found] == ["1", "2", None, None, None, None, None]
    outcomes = with_payload(texts(spark, '{"Response":"True"} junk', '{"Response":"True","b":1,"b":2}'), "v", ["b"])
    assert [(r.outcome, r.b) for r in outcomes.collect()] == [("not_json", None), ("valid", "2")]


def test_batch_files_are_whole_arrays_of_any_kind(spark):
    # Files made up for the test.
    contents = ['[{"imdbID":"1"}]', ' [{"imdbID":"1","imdbID":"2"}, 5, null, "{\\"imdbID\\":\\"3\\"}", [1]] ', "[]", '{"imdbID":"1"}', "5", "null",
                '[{"imdbID":"1"}] junk', '[{"imdbID":"1"}]]', '[{"imdbID":"1"}]}', '[{"imdbID":"1"}],[]', '[{"imdbID":"1"}],"done":1}',
                '[{"imdbID":"1"}]],"done":1}', '[{"imdbID":"1"}],"a":1', "[{'imdbID':1}]", '[{"imdbID":', "[NaN]", "", None]
    files = texts(spark, *contents).select(F.col("i").cast("string").alias("file_path"), F.lit(None).alias("landed_at"), F.col("v").alias("content"))
    report = {int(r.file_path): (r.reason, r.records, r.objects) for r in batch_file_report_frame(files).collect()}
    assert [report[i] for i in range(3)] == [(None, 1, 1), (None, 5, 1), (None, 0, 0)]
    assert [report[i][0] for i in range(3, len(contents))] == ["not_array"] * 3 + ["not_json"] * (len(contents) - 6)
    assert [(r.file_path, r.element, r.imdbID) for r in explode_batches_frame(files).orderBy("file_path").collect()] == [("0", 0, "1"), ("1", 0, "2")]


def test_a_batch_file_above_the_variant_limit_keeps_its_records(spark):
    # One made-up file of 140 MB.
    record = F.concat(F.lit(',{"imdbID":"tt1","Plot":"'), F.repeat(F.lit("x"), (F.col("id") + 1_000_000).cast("int")), F.lit('"}'))
    files = spark.range(1).select(F.lit("f").alias("file_path"), F.lit(None).alias("landed_at"), F.concat(
        F.lit('[{"imdbID":"tt0"}'), F.repeat(record, (F.col("id") + 140).cast("int")), F.lit("]")).alias("content"))
    assert explode_batches_frame(files).groupBy("imdbID").count().orderBy("imdbID").collect() == [("tt0", 1), ("tt1", 140)]
    report = batch_file_report_frame(files).first()
    assert (report.reason, report.records, report.objects) == (None, 141, 141) and report.chars > 128 << 20


def test_values_keep_their_digits(spark):
    # Records made up for the test.
    body = ('{"Response" : "True", "a":7.50,"b" : 1e3, "c":-0.10, "d":[1.50, {"x":2.0}], "e":"7.50 : 1.0", "f":"say \\"5\\": 6.0",'
            '"g":123456789012345678901234567890.10, "h":null, "j":true, "k":"", "l": 5}')
    expected = ("7.50", "1e3", "-0.10", '[1.50,{"x":2.0}]', "7.50 : 1.0", 'say "5": 6.0', "123456789012345678901234567890.10", None, "true", "", "5")
    keys = list("abcdefghjkl")
    assert tuple(with_payload(texts(spark, body), "v", keys).select(*keys).first()) == expected
    files = texts(spark, f"[{body}]").select(F.lit("f").alias("file_path"), F.col("v").alias("content"))
    assert tuple(explode_json_arrays(files, "content", keys).select(*keys).first()) == expected


def test_an_answer_above_the_variant_limit_gives_its_fields(spark):
    # One made-up answer of 140 MB.
    body = F.concat(F.lit('{"Title":"long","Year":2001,"Plot":"'), F.repeat(F.lit('x \\" 5'), (F.col("id") + 20_000_000).cast("int")),
                    F.lit('","imdbVotes":"1,234","Response":"True"}'))
    found = with_payload(spark.range(1).select(body.alias("v")), "v", ["Title", "Year", "imdbVotes", "Director"]).drop("v").first()
    assert tuple(found) == ("valid", "long", "2001", "1,234", None)


def test_only_the_first_line_of_a_file_is_dropped(spark, scratch):
    os.makedirs(f"{scratch}/file=odd")
    with open(f"{scratch}/file=odd/part-0.txt", "w", newline="") as f:
        f.write('id|name\ntt1|a\x01b\n\nid|name\ntt2|"c\n' + "".join(f"tt{i}|\x00\x01{i}\n" for i in range(3, 3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # the file is read in several blocks
    try:
        found = {(r.x, r.y) for r in scan_delimited(spark, scratch, ["x", "y"]).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {("tt1", "a\x01b"), ("id", "name"), ("tt2", '"c')} | {(f"tt{i}", f"\x00\x01{i}") for i in range(3, 3000)}


def test_numbers_beyond_their_type_are_null_and_small_ones_plain(spark):
    row = texts(spark, "9" * 400).select(plain_decimal("v"), to_float32("v")).first()
    assert tuple(row) == (None, None)
    numbers = spark.createDataFrame([(0.0001,), (7.0,), (12345678.5,), (-0.00025,)], "v double")
    assert [r[0] for r in numbers.select(number_text("v")).collect()] == ["0.0001", "7.0", "12345678.5", "-0.00025"]


def test_a_replaced_file_changes_the_fingerprint(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.range(5).coalesce(1).write.parquet(path)
    before = files_fingerprint(spark.read.parquet(path))
    assert files_fingerprint(spark.read.parquet(path)) == before
    spark.range(500).coalesce(1).write.parquet(f"{path}-new")
    part = next(f for f in os.listdir(f"{path}-new") if f.endswith(".parquet"))
    own = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    shutil.copy(os.path.join(f"{path}-new", part), os.path.join(path, own))
    for crc in (f for f in os.listdir(path) if f.endswith(".crc")):
        shutil.copy(os.path.join(f"{path}-new", f".{part}.crc"), os.path.join(path, crc)) if own in crc else None
    assert files_fingerprint(spark.read.parquet(path)) != before


def test_series_lines_land_unchanged(spark, sf001):
    landed = land_series_export(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/series_lines.parquet")
    columns = ["file_name", "line_no", "line"]
    assert landed.select(*columns).exceptAll(lines.select(*columns)).count() == 0 and landed.count() == lines.count()
    assert landed.join(lines, columns[:2]).where(F.col("run_date") != F.to_date("landed_at")).count() == 0
