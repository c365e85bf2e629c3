"""Collecting details run by run: once per landing date, or from the credits export on to the marts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import utc_date
from reelmart.functions.text import split_list, strip_whitespace
from reelmart.operators.cleaning import dedup_rows
from reelmart.operators.enrichment import latest_per_key, lookup_by_keys, valid_responses
from reelmart.operators.modeling import build_bridge
from reelmart.operators.ordering import assign_batches, batch_number, with_positions
from reelmart.plans.credits import candidate_film_ids
from reelmart.plans.details import typed_details_frame
from reelmart.plans.keys import key_list_entries
from reelmart.plans.marts import publish_star
from reelmart.plans.published import job_path
from reelmart.plans.responses import ANSWER_ORDER, detail_responses, latest_valid_frame
from reelmart.plans.schemas import DETAIL_FIELDS, LIST_SEPARATOR, MAX_BATCH_RECORDS, STARS
from reelmart.sinks.json_batches import write_json_batches
from reelmart.sinks.key_list import write_key_list
from reelmart.sinks.parquet import write_parquet, write_single_file
from reelmart.sinks.releases import release


def collect_details_by_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect the details of all listed keys once per UTC fetch date, from that date's answers
    alone, and count the records and files that each date then holds.

    Files hold 100 records in key order, under ``run_date=<date>``; a rerun replaces the
    files of the dates it collects and no others.
    """
    answers = valid_responses(detail_responses(spark, tables_dir), "body", DETAIL_FIELDS).select(
        utc_date("fetched_at").alias("run_date"), "request_key", *ANSWER_ORDER, *DETAIL_FIELDS)
    latest = latest_per_key(answers, ["run_date", "request_key"], ANSWER_ORDER).drop(*ANSWER_ORDER)
    entries = key_list_entries(spark, tables_dir).where("key != ''").select("key", "position")
    found = with_positions(lookup_by_keys(entries, latest, "key", "request_key"), ["run_date", "position"], "_place")
    # One row per date, so small enough to broadcast.
    dates = found.groupBy("run_date").agg(F.min("_place").alias("_first"))
    numbered = (found.join(F.broadcast(dates), "run_date").withColumn("seq", F.col("_place") - F.col("_first"))
                .withColumn("batch", batch_number("seq", MAX_BATCH_RECORDS)))
    path = job_path(spark, tables_dir, "collect_details_by_run_date")
    write_json_batches(numbered, path, "batch", "seq", DETAIL_FIELDS, groups=["run_date"])
    landed = spark.read.schema("value string, run_date date").text(path)
    return (landed.join(F.broadcast(dates), "run_date", "left_semi").groupBy("run_date").agg(
        F.sum(F.json_array_length("value")).alias("records"), F.count(F.lit(1)).alias("batch_files")))


def refresh_marts_from_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the credits export to the marts: list the candidate films, collect their details,
    clean them and publish two stars and both bridges; returns what became of every film id.

    All outputs are published as one release: ``key_list``, ``batches`` (JSON files of 100
    records), ``trusted_details``, the box-office and ratings stars, each dimension before its
    fact, ``country_bridge`` and ``language_bridge``.
    """
    with release(spark, job_path(spark, tables_dir, "refresh_marts_from_credits")) as folder:
        return _publish_from_credits(spark, tables_dir, folder)


def _publish_from_credits(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    path = lambda name: posixpath.join(root, name)
    ids = candidate_film_ids(spark, tables_dir).where("id IS NOT NULL").checkpoint()
    write_key_list(ids, "id", path("key_list"))
    entries = ids.withColumn("key", strip_whitespace("id"))
    answers = latest_valid_frame(detail_responses(spark, tables_dir)).select("request_key", *DETAIL_FIELDS)
    records = assign_batches(lookup_by_keys(entries.where("key != ''"), answers, "key", "request_key"),
                             ["id"], MAX_BATCH_RECORDS)
    write_json_batches(records, path("batches"), "batch", "seq", DETAIL_FIELDS)

    cleaned = typed_details_frame(records.select("id", *DETAIL_FIELDS))
    write_single_file(dedup_rows(cleaned.drop("id")), path("trusted_details"))
    trusted = spark.read.parquet(path("trusted_details"))
    for star in ("box_office", "ratings"):
        publish_star(spark, trusted, star, root)
    for column, name in (("Country", "country_bridge"), ("Language", "language_bridge")):
        write_parquet(build_bridge(trusted, ["Title"], column, LIST_SEPARATOR), path(name))

    def in_star(star: str):
        return F.forall(F.array(*[F.col(c).isNotNull() for c in STARS[star]["required"]]), lambda known: known)

    def elements(column: str):
        return F.when(F.col("Title").isNotNull() & F.col(column).isNotNull(), F.size(split_list(column, LIST_SEPARATOR)))

    found = cleaned.select("id", F.lit(True).alias("found"), "imdbID", in_star("box_office").alias("in_box_office"),
                           in_star("ratings").alias("in_ratings"), elements("Country").alias("countries"),
                           elements("Language").alias("languages"))
    return (ids.join(found, "id", "left").na.fill(False, ["found", "in_box_office", "in_ratings"])
            .na.fill(0, ["countries", "languages"]))
