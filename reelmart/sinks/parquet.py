"""Parquet writers for trusted and refined tables."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from reelmart.sinks import versioned


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_n_files(df: DataFrame, path: str, files: int) -> None:
    """Replace the table at ``path`` with exactly ``files`` Parquet files (fewer
    when there are fewer rows).

    ``repartition`` rather than ``coalesce``: the work upstream keeps its full
    parallelism and only the final write runs in ``files`` tasks.
    """
    if files == 1:
        write_single_file(df, path)
    else:
        df.repartition(files).write.mode("overwrite").parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with a single Parquet file.

    One task has to write that file. The rows are first sorted and written as
    compressed columns by all tasks, so the last one reads a fraction of what
    the rows themselves would take.
    """
    parts = posixpath.join(posixpath.dirname(path.rstrip("/")), f"_parts-{uuid.uuid4().hex}")
    (df.repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
     .write.option("compression", "zstd").parquet(parts))
    df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(1).write.mode("overwrite").parquet(path)
    versioned.remove(df.sparkSession, parts)
