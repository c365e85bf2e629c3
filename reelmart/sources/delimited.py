"""Delimited text: typed CSV scans of files and position-bound parsing of landed lines.

One expression splits lines, for parsing and for counting: a field wrapped in double
quotes keeps any separator inside it, a quote that is never closed is ordinary text,
missing trailing fields are null and extra fields are ignored. Fields are read as text and typed afterwards with the
lenient expressions of :mod:`reelmart.functions.numbers`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import ColumnOrName, _col, drop_trailing_cr


def split_fields(line: ColumnOrName, sep: str = "|") -> Column:
    """The fields of one line as an array of text, wrapping quotes included."""
    s = re.escape(sep)
    return F.regexp_extract_all(F.concat(_col(line), F.lit(sep)), F.lit(f'("[^"]*"|[^{s}]*){s}'), F.lit(1))


def parse_delimited(line: ColumnOrName, names: Sequence[str], sep: str = "|") -> Column:
    """Split one line into a struct of text fields bound by position to ``names``.

    An empty field is null; quotes around a field are removed.
    """
    return bind_fields(split_fields(line, sep), names)


def bind_fields(fields: ColumnOrName, names: Sequence[str]) -> Column:
    """The struct of :func:`parse_delimited` from an array of split fields."""
    return F.struct(*[unquoted(F.get(_col(fields), F.lit(i))).alias(n) for i, n in enumerate(names)])


def unquoted(field: Column) -> Column:
    """A split field without the quotes around it; null when empty."""
    return F.nullif(F.regexp_replace(field, r'(?s)^"(.*)"$', "$1"), F.lit(""))


def field_count(line: ColumnOrName, sep: str = "|") -> Column:
    """Number of fields in a line, not counting separators inside a quoted field."""
    return F.size(split_fields(line, sep))


def _data_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``line`` of the files at ``path``, without each file's first line and
    without blank lines. Only a newline ends a line, even within quotes."""
    lines = scan_text(spark, path)
    first = lines.where("leading").groupBy("file").agg(F.min("place").alias("place"))  # one row for each file
    return lines.join(first, ["file", "place"], "left_anti").where("line <> ''").select("file", "line")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path``, first and blank ones included, with ``file``,
    whether the line belongs to the file's first block (``leading``) and an id that rises
    within a block (``place``)."""
    lines = spark.read.schema("line string, file string").option("lineSep", "\n").text(path)
    return lines.select("file", "line", (F.col("_metadata.file_block_start") == 0).alias("leading"),
                        F.monotonically_increasing_id().alias("place"))


def scan_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = "|") -> DataFrame:
    """``file`` and the text fields of delimited files, bound by position to ``names``.

    ``path`` holds each file in a folder ``file=<name>``. First lines are headers and are
    dropped; fields are split as in :func:`parse_delimited`, and blank lines give no row.
    """
    fields = _data_lines(spark, path).select("file", parse_delimited(drop_trailing_cr("line"), names, sep).alias("_f"))
    return fields.select("file", "_f.*")


def scan_with_header(spark: SparkSession, path: str, names: Sequence[str], sep: str = "|") -> DataFrame:
    """As :func:`scan_delimited`, with the columns ``names`` found by their name in each file's
    first line; a name that a file lacks gives null."""
    def fields(line: str) -> Column:
        return F.transform(split_fields(drop_trailing_cr(line), sep), unquoted)

    headers = scan_text(spark, path).where("leading").groupBy("file").agg(
        F.min_by("line", "place").alias("_header")).select("file", fields("_header").alias("_names"))
    split = _data_lines(spark, path).select("file", fields("line").alias("_fields")).join(headers, "file")
    return split.select("file", *[
        F.get("_fields", F.nullif(F.array_position("_names", n), F.lit(0)).cast("int") - 1).alias(n) for n in names])
