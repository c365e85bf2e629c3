"""Incremental trusted details: batch files cleaned as they land."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.cleaning import coerce_columns, nullify_sentinels
from reelmart.plans.details import batch_file_report_frame, explode_batches_frame
from reelmart.plans.schemas import DETAIL_FIELDS, DETAIL_SENTINEL, detail_typing
from reelmart.streaming.common import (
    append_new_distinct, read_batches, run_all_until_caught_up, stream_root, stream_table,
)

TRUSTED_SCHEMA = ("Title string, Year int, Runtime int, Director string, Country string, BoxOffice bigint, "
                  "imdbRating float, imdbVotes int, imdbID int, Language string")


def stream_trusted_details(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Trusted details maintained from the stream of landed batch files.

    Two streaming queries share the source. One explodes and cleans readable
    files; each micro-batch collapses repeated rows with a hash aggregate and
    appends only rows, equal in all ten cleaned columns with nulls equal, that
    earlier batches did not output (a folder per batch id, so a replay rewrites
    its own folder). The other sets unreadable files aside through Spark's
    exactly-once file sink. Each has its own checkpoint and both run together.
    Returns the trusted rows.
    """
    root = stream_root(spark, "trusted_details", tables_dir, ["detail_batches"], output_root)
    batches = stream_table(spark, tables_dir, "detail_batches")

    records = explode_batches_frame(batches)
    cleaned = coerce_columns(nullify_sentinels(records.select(*DETAIL_FIELDS), DETAIL_FIELDS, DETAIL_SENTINEL),
                             detail_typing())
    sink = posixpath.join(root, "trusted_details")

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_distinct(spark, batch, sink, batch_id, DETAIL_FIELDS, TRUSTED_SCHEMA)

    bad = (batch_file_report_frame(batches).where(F.col("reason").isNotNull())
           .select("file_path", "landed_at", "reason", "chars"))
    quarantine = posixpath.join(root, "quarantine")
    run_all_until_caught_up([
        (cleaned.writeStream.foreachBatch(append), posixpath.join(root, "_checkpoint")),
        (bad.writeStream.format("parquet").option("path", quarantine).outputMode("append"),
         posixpath.join(root, "_checkpoint_quarantine")),
    ])
    return read_batches(spark, sink, TRUSTED_SCHEMA).select(*DETAIL_FIELDS)

