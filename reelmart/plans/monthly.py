"""Monthly releases of current details and both stars, readable side by side.

Every month in which a usable answer was fetched has a release, made from all answers up to
its end. Releases lie in folders named for their month within each table and are never
written again; the stars' dimensions are written before the facts that use their ids.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import utc_date
from reelmart.operators.cleaning import require_non_null
from reelmart.operators.enrichment import latest_per_key
from reelmart.operators.ordering import with_positions
from reelmart.plans.published import job_path
from reelmart.plans.responses import ANSWER_ORDER, detail_responses, identified_details_frame
from reelmart.plans.schemas import DETAIL_FIELDS, STAR_ID, STAR_KEY, STARS
from reelmart.sinks import versioned
from reelmart.sources.tables import files_fingerprint

RELEASED_STARS = ["box_office", "ratings"]


def details_by_release(answers: DataFrame) -> DataFrame:
    """``month`` and the ten detail fields: for every month with an answer, each film's newest
    answer up to its end."""
    dated = answers.withColumn("month", F.trunc(utc_date("fetched_at"), "month"))
    newest = latest_per_key(dated, ["month", "imdbID"], ANSWER_ORDER).select("month", *DETAIL_FIELDS).checkpoint()
    months = [r[0] for r in newest.select("month").distinct().orderBy("month").collect()]  # a calendar's months
    # A film has one row for each month at most, so its rows fit one array.
    films = newest.groupBy("imdbID").agg(F.sort_array(F.collect_list(F.struct("month", F.struct(*DETAIL_FIELDS).alias("row")))).alias("held"))
    releases = films.select(F.explode(F.lit(months).cast("array<date>")).alias("month"), "held")
    known = F.filter("held", lambda v: v["month"] <= F.col("month"))
    return releases.select("month", F.try_element_at(known, F.lit(-1))["row"].alias("row")).where("row is not null").select("month", "row.*")


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_releases(spark: SparkSession, answers: DataFrame, root: str) -> None:
    """Write all releases under ``root``: ``current_details`` and, for both stars, a dimension and a fact."""
    details = _write(details_by_release(answers), posixpath.join(root, "current_details"))
    for star in RELEASED_STARS:
        kept = require_non_null(details, STARS[star]["required"])
        members = with_positions(kept.select("month", STAR_KEY).distinct(), ["month", STAR_KEY], "place")
        firsts = members.groupBy("month").agg(F.min("place").alias("first"))
        numbered = members.join(F.broadcast(firsts), "month").select("month", STAR_KEY, (F.col("place") - F.col("first")).alias(STAR_ID))
        dimension = _write(numbered, posixpath.join(root, f"{star}_director_dim"))
        _write(kept.join(dimension, ["month", STAR_KEY]).select("month", *STARS[star]["fact"], STAR_ID), posixpath.join(root, f"{star}_fact"))
    newest = details.agg(F.max("month")).first()[0]
    versioned.write_marker(spark, posixpath.join(root, "current.json"), {"month": newest and newest.isoformat()})


def _released(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A release's films as published: ``month``, ``imdbID`` and everything that can change, directors by name."""
    if table == "current_details":
        rows, columns = spark.read.parquet(posixpath.join(root, table)), DETAIL_FIELDS
    else:
        fact, dimension = (spark.read.parquet(posixpath.join(root, f"{table}_{t}")) for t in ("fact", "director_dim"))
        rows, columns = fact.join(dimension, ["month", STAR_ID]), [*STARS[table]["fact"], STAR_KEY]
    return rows.select(F.lit(table).alias("table_name"), "month", "imdbID", F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in columns]).alias("content"))


def publish_monthly_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the monthly releases and report what each changed: films in it, and those added,
    removed and changed since the one before.

    The folder is named for the state of the input. A rerun on the same input finds the
    releases complete and leaves them alone; answers that land later make new ones beside them.
    """
    responses = detail_responses(spark, tables_dir)
    root = posixpath.join(job_path(spark, tables_dir, "monthly_releases"), files_fingerprint(responses))
    if versioned.read_marker(spark, posixpath.join(root, "current.json")) is None:
        publish_releases(spark, identified_details_frame(responses), root)
    tables = ["current_details", *RELEASED_STARS]
    months = [r[0] for r in spark.read.parquet(posixpath.join(root, "current_details")).select("month").distinct().orderBy("month").collect()]
    following = spark.createDataFrame(list(zip(months, months[1:])), "month date, next date")
    grid = spark.createDataFrame([(m, t) for m in months for t in tables], "month date, table_name string")
    now = _released(spark, root, tables[0])
    for table in tables[1:]:
        now = now.unionByName(_released(spark, root, table))
    before = now.join(F.broadcast(following), "month").select("table_name", F.col("next").alias("month"), "imdbID", F.col("content").alias("earlier"))
    films = (now.withColumn("earlier", F.lit(None).cast("bigint")).unionByName(before.withColumn("content", F.lit(None).cast("bigint")))
             .groupBy("month", "table_name", "imdbID").agg(F.max("content").alias("now"), F.max("earlier").alias("earlier")))
    changes = films.groupBy("month", "table_name").agg(
        F.count("now").alias("films"), F.count_if(F.col("earlier").isNull()).alias("added"),
        F.count_if(F.col("now").isNull()).alias("removed"), F.count_if(F.col("now") != F.col("earlier")).alias("changed"))
    return grid.join(changes, ["month", "table_name"], "left").na.fill(0)
