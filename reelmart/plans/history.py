"""The history of every film's details: which values held from when to when.

One film may hold a large share of all answers, so answers are sorted over the whole table
in (film, time) order and every task compares the answers of its range, with what came
before handed over from the range below. No task needs all answers of a film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.ordering import with_earlier, with_positions
from reelmart.plans.published import job_path
from reelmart.plans.responses import ANSWER_ORDER, detail_responses, identified_details_frame
from reelmart.plans.schemas import DETAIL_FIELDS
from reelmart.sinks.releases import publish_table

VALUES = [c for c in DETAIL_FIELDS if c != "imdbID"]


def detail_versions_frame(answers: DataFrame) -> DataFrame:
    """One row per film and version of its details.

    ``answers`` are cleaned valid answers. In the order of ``fetched_at`` and ``response_id``,
    an answer whose values all equal those before it (nulls equal) belongs to their version.
    """
    values = F.struct(*VALUES)
    compared = with_earlier(answers, ["imdbID"], ANSWER_ORDER, values, "_before")
    first = F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before"))
    placed = with_positions(compared.select("imdbID", *ANSWER_ORDER, *VALUES, first.alias("_first")), ["imdbID", *ANSWER_ORDER], "_place")
    starts = with_positions(placed.where("_first").drop("_first"), ["_place"], "_number")
    # Seen from the end, the version that follows is the one before; it ends where that starts.
    latest = with_earlier(starts.withColumn("_back", -F.col("_number")), ["imdbID"], ["_back"],
                          F.struct("fetched_at", "_place"), "_next")
    films = (placed.groupBy("imdbID").agg(F.max("_place").alias("_last"))
             .join(starts.groupBy("imdbID").agg(F.min("_number").alias("_zero")), "imdbID"))
    return latest.join(films, "imdbID").select(
        "imdbID", (F.col("_number") - F.col("_zero") + 1).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"), F.col("_next.fetched_at").alias("valid_to"),
        (F.coalesce("_next._place", F.col("_last") + 1) - F.col("_place")).alias("responses"), *VALUES)


def film_detail_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the table of every film's detail versions, late answers included, and return it."""
    versions = detail_versions_frame(identified_details_frame(detail_responses(spark, tables_dir)))
    return publish_table(spark, versions, job_path(spark, tables_dir, "film_detail_history"))
