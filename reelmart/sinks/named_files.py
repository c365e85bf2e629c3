"""Text files at exact paths, for readers that expect the names of the original tools.

Spark names its own files. Rows are therefore written to a folder for each target first
and the finished files are renamed, so a target appears complete or not at all.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sinks import versioned


def write_named_files(df: DataFrame, root: str, path: str, line: str, order: Sequence[str] = (),
                      replace: bool = False) -> None:
    """Write the values of ``line`` to the files that ``path`` names below ``root``, in ``order``,
    each ended by a newline. Files that exist are replaced; others stay, or go with ``replace``.

    One task writes a file, as its lines have one order; it sorts on disk where memory is
    short. The driver renames one file after the other and sees only their names.
    """
    spark = df.sparkSession
    staged = root if replace else posixpath.join(root, f"_staged-{uuid.uuid4().hex}")
    lines = df.select(F.col(path).alias("_path"), F.col(line).alias("_line"), *order)
    (lines.repartition("_path").sortWithinPartitions("_path", *order).select("_path", "_line")
     .write.mode("overwrite").options(partitionOverwriteMode="static", maxRecordsPerFile=0)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("_path").text(staged))
    for name in versioned.list_dirs(spark, staged):
        folder = posixpath.join(staged, name)
        _move_only_file(spark, folder, posixpath.join(root, unquote(name.removeprefix("_path="))))
        versioned.remove(spark, folder)
    if not replace:
        versioned.remove(spark, staged)


def _move_only_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one data file in ``folder`` to ``target``, replacing what is there."""
    [part] = [n for n in versioned.list_names(spark, folder) if n.startswith("part-")]
    versioned.rename_over(spark, posixpath.join(folder, part), target)


def count_per_file(spark: SparkSession, root: str, prefix: str, amount: str = "1") -> DataFrame:
    """``path`` (relative to ``root``) and ``records`` of the files below ``root/prefix``: the sum
    over their lines of the SQL expression ``amount`` on ``value``."""
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .text(posixpath.join(root, prefix)).select("value", F.col("_metadata.file_path").alias("_uri")))
    counted = lines.groupBy("_uri").agg(F.sum(F.expr(amount)).cast("bigint").alias("records"))
    # Paths come percent-encoded, with a plain "+" left as it is.
    decoded = F.url_decode(F.replace("_uri", F.lit("+"), F.lit("%2B")))
    below = F.length(F.substring_index(decoded, f"{posixpath.basename(root)}/{prefix}/", 1))
    return counted.select(F.substring(decoded, below + len(posixpath.basename(root)) + 2, F.length(decoded)).alias("path"), "records")
