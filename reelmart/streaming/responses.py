"""Incremental jobs over the stream of landed detail answers: the current-details
table and daily lookup outcome counts."""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import utc_date
from reelmart.operators.cleaning import coerce_columns, nullify_sentinels
from reelmart.operators.enrichment import latest_per_key, response_outcome, valid_responses
from reelmart.plans.responses import ANSWER_ORDER, identified_details_frame
from reelmart.plans.schemas import DETAIL_FIELDS, DETAIL_SENTINEL, STARS, detail_typing
from reelmart.sinks import versioned
from reelmart.streaming.common import (
    merge_latest, number_new_members, read_batches, read_latest, run_until_caught_up, stream_root, stream_table,
)

CURRENT_COLUMNS = ["imdbID", "response_id", "fetched_at",
                   *[c for c in DETAIL_FIELDS if c != "imdbID"]]
CURRENT_SCHEMA = ("imdbID int, response_id bigint, fetched_at timestamp, Title string, Year int, "
                  "Runtime int, Director string, Country string, BoxOffice bigint, imdbRating float, "
                  "imdbVotes int, Language string")
DIRECTOR_SCHEMA = "Director string, DirectorId bigint"
OUTCOME_SCHEMA = "fetch_date date, outcome string, responses bigint"


def stream_current_details(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The current-details table kept up to date from the answer stream.

    Each micro-batch cleans its valid answers like trusted details, keeps the
    newest per ``imdbID`` and merges them into the table (a new immutable
    version per batch; see :func:`reelmart.streaming.common.merge_latest`), so a
    late answer never replaces a newer one and a replayed batch changes nothing.
    """
    root = stream_root(spark, "current_details", tables_dir, ["detail_responses"], output_root)
    table = posixpath.join(root, "current_details")
    answers = stream_table(spark, tables_dir, "detail_responses").select("response_id", "fetched_at", "body")

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = valid_responses(batch, "body", DETAIL_FIELDS).drop("body")
        cleaned = coerce_columns(nullify_sentinels(valid, DETAIL_FIELDS, DETAIL_SENTINEL), detail_typing())
        newest = latest_per_key(cleaned.where(F.col("imdbID").isNotNull()), ["imdbID"], ANSWER_ORDER)
        merge_latest(spark, newest.select(*CURRENT_COLUMNS), table, batch_id, ["imdbID"], ANSWER_ORDER)

    run_until_caught_up(answers.writeStream.foreachBatch(merge), posixpath.join(root, "_checkpoint"))
    return read_latest(spark, table, CURRENT_SCHEMA).select(*CURRENT_COLUMNS)


def stream_box_office_star(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The box-office star kept up to date from the answer stream: its fact with each film's director.

    A director enters the dimension with the first complete answer that names them, also a
    late or outdated one, and keeps that id. New members are written before the facts that
    use them. The fact holds the newest answer of each film; while that one is incomplete,
    the film has no director id and is not part of the star.
    """
    root = stream_root(spark, "box_office_star", tables_dir, ["detail_responses"], output_root)
    dimension, fact = posixpath.join(root, "director_dim"), posixpath.join(root, "fact")
    answers = stream_table(spark, tables_dir, "detail_responses").select("response_id", "fetched_at", "body")

    def update(batch: DataFrame, batch_id: int) -> None:
        details = identified_details_frame(batch).select(*CURRENT_COLUMNS).persist()
        complete = reduce(and_, (F.col(c).isNotNull() for c in STARS["box_office"]["required"]))
        directors = details.where(complete).groupBy("Director").agg(F.min("response_id").alias("first_response"))
        ids = number_new_members(spark, directors, dimension, batch_id, "Director", "first_response", "DirectorId", DIRECTOR_SCHEMA)
        newest = latest_per_key(details, ["imdbID"], ANSWER_ORDER)
        rows = newest.join(ids, "Director", "left").withColumn("DirectorId", F.when(complete, F.col("DirectorId")))
        merge_latest(spark, rows.select(*CURRENT_COLUMNS, "DirectorId"), fact, batch_id, ["imdbID"], ANSWER_ORDER)
        details.unpersist()

    run_until_caught_up(answers.writeStream.foreachBatch(update), posixpath.join(root, "_checkpoint"))
    films = read_latest(spark, fact, f"{CURRENT_SCHEMA}, DirectorId bigint").drop("Director")
    return films.join(read_batches(spark, dimension, DIRECTOR_SCHEMA), "DirectorId").select(
        "imdbID", "Title", "Year", "Runtime", "Country", "BoxOffice", "Language", "DirectorId", "Director")


def stream_lookup_outcomes(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Daily counts of lookup outcomes (``valid`` or a quarantine reason) from the
    answer stream; late answers count toward their own fetch date.

    A streaming aggregation keeps the running count per (date, outcome) in the
    state store, which the checkpoint makes exactly-once across restarts; each
    micro-batch writes the complete table as a new version.
    """
    root = stream_root(spark, "lookup_outcomes", tables_dir, ["detail_responses"], output_root)
    table = posixpath.join(root, "lookup_outcomes")
    answers = stream_table(spark, tables_dir, "detail_responses")
    counts = (answers.select(utc_date("fetched_at").alias("fetch_date"), response_outcome("body").alias("outcome"))
              .groupBy("fetch_date", "outcome").agg(F.count(F.lit(1)).alias("responses")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(table, f"v={batch_id}"))

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish),
                        posixpath.join(root, "_checkpoint"))
    latest = versioned.latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.parquet(latest).select("fetch_date", "outcome", "responses")
