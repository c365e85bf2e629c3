"""JSON batch files: one JSON array of records per file, one row per element."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.json import json_array_fields


def explode_json_arrays(df: DataFrame, content: str, fields: Sequence[str],
                        keep: Sequence[str] = (), element: str = "element") -> DataFrame:
    """One row per object element of the JSON array held in column ``content``.

    ``element`` is the element's 0-based index in its array. Each of ``fields`` is
    taken by exact key (see :func:`reelmart.functions.json.json_fields`). Content
    that does not parse, or is not an array, yields no rows; non-object elements
    are skipped but keep their place in the numbering.
    """
    parsed = df.select(*keep, F.posexplode(json_array_fields(content, fields)).alias("_pos", "_value"))
    return (parsed.where(F.col("_value").isNotNull())
            .select(*keep, F.col("_pos").cast("int").alias(element), *[F.col("_value")[f].alias(f) for f in fields]))


def scan_json_batches(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """``file``, ``element`` and the text fields of JSON batch files, compact or indented, as
    :func:`explode_json_arrays` reads them. ``path`` holds each file in a folder ``file=<name>``."""
    contents = spark.read.schema("content string, file string").text(path, wholetext=True)
    return explode_json_arrays(contents, "content", fields, keep=["file"])
