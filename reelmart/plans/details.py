"""Title-detail batch files: reading, quarantine, size checks and cleaning to trusted rows.

Raw detail files land as one row per file (``file_path``, ``landed_at``,
``content``), each holding a JSON array of at most 100 detail records. The
trusted table is the typed, whole-row-deduplicated set of those records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import path_run_date
from reelmart.functions.json import is_json_text, json_array_fields
from reelmart.operators.cleaning import coerce_columns, dedup_rows, nullify_sentinels
from reelmart.plans.schemas import (
    DETAIL_BATCH_PREFIX, DETAIL_FIELDS, DETAIL_SENTINEL, MAX_BATCH_RECORDS, NARROW_DETAIL_FIELDS,
    detail_typing,
)
from reelmart.sinks.parquet import write_n_files
from reelmart.sources.json_batches import explode_json_arrays
from reelmart.sources.tables import read_table

def detail_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detail_batches")


# ---------------------------------------------------------------- frames

def explode_batches_frame(batches: DataFrame) -> DataFrame:
    """One row per object element of each readable batch file, ten fields as text."""
    return explode_json_arrays(batches, "content", DETAIL_FIELDS, keep=["file_path"])


def typed_details_frame(records: DataFrame, box_office_type: str = "bigint",
                        fields: list[str] = DETAIL_FIELDS) -> DataFrame:
    """Sentinel nulls, digit stripping and lenient casts; other columns stay as they are.

    ``N/A`` is nulled while every field is still text, so typing never meets it.
    """
    typing = {k: v for k, v in detail_typing(box_office_type).items() if k in fields}
    return coerce_columns(nullify_sentinels(records, fields, DETAIL_SENTINEL), typing)


def clean_details_frame(records: DataFrame, box_office_type: str = "bigint",
                        fields: list[str] = DETAIL_FIELDS) -> DataFrame:
    """The typed fields of the records, each distinct row once."""
    return dedup_rows(typed_details_frame(records.select(*fields), box_office_type, fields))


def batch_file_report_frame(batches: DataFrame) -> DataFrame:
    """Per file: its content, parse status, element and object counts (arrays only)."""
    parsed = batches.select("file_path", "landed_at", "content",
                            json_array_fields("content", ["imdbID"]).alias("_elements"))
    elements = F.col("_elements")
    return parsed.select(
        "file_path", "landed_at", "content",
        F.when(elements.isNull(), F.when(is_json_text("content"), F.lit("not_array"))
               .otherwise(F.lit("not_json"))).alias("reason"),
        F.coalesce(F.char_length("content"), F.lit(0)).cast("bigint").alias("chars"),
        F.size(elements).alias("records"),
        F.size(F.filter(elements, lambda e: e.isNotNull())).alias("objects"))


# ---------------------------------------------------------------- queries

def explode_detail_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batch files as one row per JSON array element (``file_path``,
    ``element``) with the ten detail fields as text."""
    return explode_batches_frame(detail_batches(spark, tables_dir))


def batch_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch files that cannot be read as a JSON array, with the reason
    (``not_json`` or ``not_array``) and the content length in characters."""
    report = batch_file_report_frame(detail_batches(spark, tables_dir))
    return report.where(F.col("reason").isNotNull()).select("file_path", "landed_at", "reason", "chars")


def batch_file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts of readable batch files against the at-most-100 rule."""
    report = batch_file_report_frame(detail_batches(spark, tables_dir))
    return report.where(F.col("reason").isNull()).select(
        "file_path", path_run_date("file_path", DETAIL_BATCH_PREFIX).alias("run_date"),
        F.col("records").cast("int").alias("records"), F.col("objects").cast("int").alias("objects"),
        (F.col("records") > MAX_BATCH_RECORDS).alias("oversize"))


def trusted_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted details: cleaned, typed and deduplicated detail records."""
    return clean_details_frame(explode_detail_batches(spark, tables_dir))


def trusted_details_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted details with box office read as a 32-bit integer, as first published."""
    return clean_details_frame(explode_detail_batches(spark, tables_dir), box_office_type="int")


def trusted_details_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column variant (Title to BoxOffice), deduplicated on those six only."""
    return clean_details_frame(explode_detail_batches(spark, tables_dir), fields=NARROW_DETAIL_FIELDS)


def detail_snapshot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with several trusted rows: how many, their vote range and which
    columns disagree (null counts as a value)."""
    trusted = trusted_details(spark, tables_dir).where(F.col("imdbID").isNotNull())
    others = [c for c in DETAIL_FIELDS if c != "imdbID"]
    # A column differs when its least and greatest values do, or when only some are null.
    agg = trusted.groupBy("imdbID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("imdbVotes").alias("min_votes"), F.max("imdbVotes").alias("max_votes"),
        *[((F.min(c) != F.max(c)) | (F.count(c).between(1, F.count(F.lit(1)) - 1))).alias(f"_d_{c}")
          for c in others])
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(others)]),
        lambda x: x.isNotNull())
    return agg.where(F.col("versions") >= 2).select(
        "imdbID", "versions", "min_votes", "max_votes", differing.alias("differing"))


# ---------------------------------------------------------------- jobs

def publish_trusted_details(spark: SparkSession, tables_dir: str, output_path: str,
                            quarantine_path: str | None = None, files: int = 1,
                            box_office_type: str = "bigint") -> dict:
    """Write trusted details as ``files`` Parquet files (one by default) and,
    when ``quarantine_path`` is given, the list of unreadable batch files.

    Returns the number of trusted rows and of quarantined files.
    """
    batches = detail_batches(spark, tables_dir)
    trusted = clean_details_frame(explode_batches_frame(batches), box_office_type)
    write_n_files(trusted, output_path, files)
    result = {"trusted_rows": spark.read.parquet(output_path).count()}
    if quarantine_path:
        bad = batch_file_report_frame(batches).where(F.col("reason").isNotNull())
        bad.select("file_path", "landed_at", "reason", "chars").write.mode("overwrite").parquet(quarantine_path)
        result["quarantined_files"] = spark.read.parquet(quarantine_path).count()
    return result


def publish_trusted_details_narrow(spark: SparkSession, tables_dir: str, output_path: str,
                                   files: int = 4) -> int:
    """Write the six-column trusted details as ``files`` Parquet files (four by
    default); returns the row count."""
    narrow = trusted_details_narrow(spark, tables_dir)
    write_n_files(narrow, output_path, files)
    return spark.read.parquet(output_path).count()


def publish_batch_file_quarantine(spark: SparkSession, tables_dir: str, readable_path: str,
                                  quarantine_path: str) -> dict:
    """Copy batch files aside by readability: files whose content is a JSON
    array go to ``readable_path``, the others (with ``reason`` and ``chars``)
    to ``quarantine_path``; both keep ``file_path``, ``landed_at`` and
    ``content`` unchanged. Returns the number of files in each."""
    marked = batch_file_report_frame(detail_batches(spark, tables_dir)).drop("records", "objects").checkpoint()
    (marked.where(F.col("reason").isNull()).select("file_path", "landed_at", "content")
     .write.mode("overwrite").parquet(readable_path))
    (marked.where(F.col("reason").isNotNull()).select("file_path", "landed_at", "content", "reason", "chars")
     .write.mode("overwrite").parquet(quarantine_path))
    return {"readable": spark.read.parquet(readable_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}
