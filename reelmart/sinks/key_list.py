"""Key-list writer: one UTF-8 key per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_key_list(df: DataFrame, column: str, path: str) -> None:
    """Replace the key list at ``path`` with the non-null values of ``column``,
    one per line, in no defined order."""
    df.where(F.col(column).isNotNull()).select(F.col(column).cast("string")).write.mode("overwrite").text(path)
