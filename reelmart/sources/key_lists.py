"""Key lists: files with one key per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import strip_whitespace


def scan_key_list(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """One stripped key per line of the files at ``path``; blanks and duplicates are kept."""
    return spark.read.text(path).select(strip_whitespace(F.col("value")).alias(key))
