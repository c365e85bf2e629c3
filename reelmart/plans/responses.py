"""Title-detail lookup answers: validity, latest answer per key, quarantine,
success counts, missing keys, re-fetch changes and the current-details table.

Answers land as ``detail_responses`` (``response_id``, ``request_key``,
``fetched_at``, ``body``). An answer is valid when its body is a JSON object
whose ``Response`` value, as text, is ``true`` in any letter case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.enrichment import (
    VALID, latest_per_key, response_outcome, valid_responses, with_payload,
)
from reelmart.functions.numbers import digits_to_integer
from reelmart.plans.details import typed_details_frame
from reelmart.plans.keys import key_entries_frame
from reelmart.plans.schemas import DETAIL_FIELDS
from reelmart.sources.tables import read_table

ANSWER_ORDER = ["fetched_at", "response_id"]


def detail_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detail_responses")


# ---------------------------------------------------------------- frames

def latest_valid_frame(responses: DataFrame, fields: list[str] = DETAIL_FIELDS) -> DataFrame:
    """Per request key, the valid answer with the latest ``fetched_at`` (ties to
    the larger ``response_id``), with the listed detail fields as text."""
    valid = valid_responses(responses.select("request_key", "response_id", "fetched_at", "body"),
                            "body", fields).drop("body")
    return latest_per_key(valid, ["request_key"], ANSWER_ORDER).select(
        "request_key", "response_id", "fetched_at", *fields)


def valid_keys_frame(responses: DataFrame) -> DataFrame:
    """Distinct request keys with at least one valid answer."""
    outcome = response_outcome("body")
    return responses.where(outcome == VALID).select("request_key").distinct()


def identified_details_frame(responses: DataFrame) -> DataFrame:
    """Valid answers cleaned like trusted details, those with an ``imdbID``."""
    valid = valid_responses(responses.select("response_id", "fetched_at", "body"), "body",
                            DETAIL_FIELDS).drop("body")
    return typed_details_frame(valid).where(F.col("imdbID").isNotNull())


def current_details_frame(responses: DataFrame) -> DataFrame:
    """Valid answers cleaned like trusted details, newest per cleaned ``imdbID``."""
    latest = latest_per_key(identified_details_frame(responses), ["imdbID"], ANSWER_ORDER)
    return latest.select("imdbID", "response_id", "fetched_at",
                         *[c for c in DETAIL_FIELDS if c != "imdbID"])


# ---------------------------------------------------------------- queries

def latest_valid_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per requested key: its latest valid response, ten fields as text."""
    return latest_valid_frame(detail_responses(spark, tables_dir))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that cannot be used, with the reason and the body's Error text."""
    responses = detail_responses(spark, tables_dir)
    classified = with_payload(responses, "body", ["Error"])
    return classified.where(F.col("outcome") != VALID).select(
        "response_id", "request_key", "fetched_at", F.col("outcome").alias("reason"),
        F.col("Error").alias("error"))


def count_lookup_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many key-list lines find a usable detail answer: the extractor's run metric."""
    keys = key_entries_frame(read_table(spark, tables_dir, "key_lines"), with_position=False)
    valid = valid_keys_frame(detail_responses(spark, tables_dir)).withColumn("_hit", F.lit(True))
    # Count lines per key first: a key repeated many times becomes one row per task.
    per_key = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_lines"))
    joined = per_key.join(valid.withColumnRenamed("request_key", "key"), "key", "left")
    blank = F.col("key") == ""
    return joined.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("key_lines"),
        F.coalesce(F.sum(F.when(blank, F.col("_lines"))), F.lit(0)).cast("bigint").alias("blank_keys"),
        F.coalesce(F.sum(F.when(~blank & F.col("_hit"), F.col("_lines"))), F.lit(0)).cast("bigint").alias("succeeded"),
        F.coalesce(F.sum(F.when(~blank & F.col("_hit").isNull(), F.col("_lines"))), F.lit(0))
        .cast("bigint").alias("failed"))


def missing_detail_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank listed keys with no valid answer yet, and how many
    key lines carry each: the next lookups to schedule."""
    keys = key_entries_frame(read_table(spark, tables_dir, "key_lines"), with_position=False)
    per_key = keys.where(F.col("key") != "").groupBy("key").agg(F.count(F.lit(1)).alias("occurrences"))
    valid = valid_keys_frame(detail_responses(spark, tables_dir)).withColumnRenamed("request_key", "key")
    return per_key.join(valid, "key", "left_anti")


def lookup_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For keys with several valid answers: how the vote count moved between the
    first and the latest."""
    responses = detail_responses(spark, tables_dir).select("request_key", "response_id", "fetched_at", "body")
    valid = valid_responses(responses, "body", ["imdbVotes"]).drop("body")
    votes = valid.withColumn("votes", digits_to_integer("imdbVotes", "int")).drop("imdbVotes")
    order = F.struct("fetched_at", "response_id")
    agg = votes.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by(F.struct("fetched_at", "votes"), order).alias("_first"),
        F.max_by(F.struct("fetched_at", "votes"), order).alias("_last"))
    return agg.where(F.col("fetches") >= 2).select(
        "request_key", "fetches",
        F.col("_first.fetched_at").alias("first_at"), F.col("_last.fetched_at").alias("last_at"),
        F.col("_first.votes").alias("first_votes"), F.col("_last.votes").alias("last_votes"))


def upsert_current_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-details table: one row per title id from its newest valid answer."""
    return current_details_frame(detail_responses(spark, tables_dir))


# ---------------------------------------------------------------- jobs

def merge_current_details(spark: SparkSession, updates: DataFrame, table_path: str) -> str:
    """Merge cleaned answers into the current-details table at ``table_path``.

    The table is a series of immutable versions ``<table_path>/v=<n>``; a merge
    writes version n+1 from version n and the updates (newest by ``fetched_at``
    then ``response_id`` per ``imdbID``), so a failed merge leaves version n
    readable and merging the same updates again changes nothing. Returns the
    path of the new version.
    """
    from reelmart.sinks.versioned import latest_version, next_version_path
    current = latest_version(spark, table_path)
    combined = updates if current is None else spark.read.parquet(current).unionByName(updates)
    merged = latest_per_key(combined, ["imdbID"], ANSWER_ORDER).select(*updates.columns)
    target = next_version_path(spark, table_path)
    merged.write.mode("overwrite").parquet(target)
    return target


def publish_response_quarantine(spark: SparkSession, tables_dir: str, valid_path: str,
                                quarantine_path: str) -> dict:
    """Write usable answers and quarantined ones to separate tables, from one parse of the bodies."""
    classified = with_payload(detail_responses(spark, tables_dir), "body", ["Error"]).checkpoint()
    classified.where(F.col("outcome") == VALID).drop("outcome", "Error").write.mode("overwrite").parquet(valid_path)
    (classified.where(F.col("outcome") != VALID)
     .select("response_id", "request_key", "fetched_at", "body", F.col("outcome").alias("reason"),
             F.col("Error").alias("error"))
     .write.mode("overwrite").parquet(quarantine_path))
    return {"valid": spark.read.parquet(valid_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}
