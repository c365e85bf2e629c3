"""The raw zone: landed data addressed by origin, format, dataset and date.

Layout: ``<root>/<origin>/<format>[/<dataset>]/<date column>=<yyyy-MM-dd>/``.
Writes use dynamic partition overwrite, so landing rows again replaces exactly
the dates those rows carry and leaves every other date untouched.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def raw_path(root: str, origin: str, fmt: str, dataset: str | None = None) -> str:
    parts = [root.rstrip("/"), origin, fmt] + ([dataset] if dataset else [])
    return posixpath.join(*parts)


def land_raw(df: DataFrame, root: str, origin: str, fmt: str, dataset: str | None,
             date_column: str) -> str:
    """Land ``df`` partitioned by ``date_column``; a rerun replaces only its own dates.

    Rows are brought together by date first, so the number of files follows the size of the
    data; adaptive execution splits a date with a large share of it over several tasks.
    """
    path = raw_path(root, origin, fmt, dataset)
    (df.hint("rebalance", F.col(date_column)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_column).parquet(path))
    return path
