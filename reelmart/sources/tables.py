"""Landed tables: one Parquet dataset per table under a common root."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name``; Catalyst prunes columns and pushes filters into the scan.

    JSON objects in a table may repeat a key; the session then keeps its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(table_path(root, name))


def files_fingerprint(*tables: DataFrame) -> str:
    """A name for the present state of the tables' files: their paths, sizes and times."""
    states = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        states.append(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])
    return hashlib.sha1(repr(states).encode()).hexdigest()[:16]


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)
