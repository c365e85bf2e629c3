"""Physical plan checks: no Python evaluation, filters reach the scan, and no
window or sort over all rows in one partition where the input is unbounded."""

from __future__ import annotations

import pytest

from reelmart.plans import credits, crosscheck, details, listings, marts, responses

PLAN_CHECKED = [details.trusted_details, marts.box_office_fact, marts.country_bridge, responses.latest_valid_responses,
                credits.parse_credit_lines, credits.trusted_credits, listings.listing_results,
                crosscheck.film_cast_with_details, responses.count_lookup_successes, credits.describe_trusted_credits,
                listings.enrich_genre_listing]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLAN_CHECKED)
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_star_filter_pushes_into_the_trusted_scan(spark, sf001, scratch):
    from reelmart.operators.cleaning import require_non_null
    from reelmart.plans.details import trusted_details
    from reelmart.plans.schemas import STARS
    trusted_details(spark, sf001).write.mode("overwrite").parquet(scratch + "/t")
    spec = STARS["box_office"]
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = require_non_null(spark.read.parquet(scratch + "/t"), spec["required"]).select(*spec["fact"])
    plan = plan_text(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert all(f"IsNotNull({c})" in pushed for c in spec["required"])
    assert "ReadSchema: struct<Title:string,Year:int,Runtime:int,Director:string,Country:string," in plan


def test_bridges_need_no_shuffle(spark, sf001):
    # The bridge adds no exchange to those trusted details already needs.
    bridge = plan_text(marts.country_bridge(spark, sf001))
    trusted = plan_text(details.trusted_details(spark, sf001))
    assert bridge.count("Exchange") == trusted.count("Exchange")


def test_only_answers_to_listed_films_are_parsed(spark, sf001):
    plan = listings.enrich_genre_listing(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    semi_join = plan.index("Join LeftSemi")
    # The answers are parsed above the semi-join, so after it.
    assert "Response" in plan[:semi_join]
    assert "Response" not in plan[semi_join:]


def test_hot_key_join_is_split(spark):
    from pyspark.sql import functions as F
    from reelmart.plans.keys import found_records_frame
    from reelmart.plans.schemas import DETAIL_FIELDS
    # Key entries made up for the test: one key holds a third of the lines.
    entries = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("tt0999999")).otherwise(F.format_string("tt%07d", F.col("id"))).alias("key"),
        F.col("id").alias("position"))
    answers = spark.range(0, 60000).select(
        F.format_string("tt%07d", F.col("id")).alias("request_key"),
        *[F.lit("x").alias(c) for c in DETAIL_FIELDS]).unionByName(
        spark.createDataFrame([("tt0999999",) + ("hot",) * len(DETAIL_FIELDS)],
                              "request_key string, " + ", ".join(f"{c} string" for c in DETAIL_FIELDS)))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.shuffle.partitions": "16"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = found_records_frame(entries.where(F.col("position") % 3 != 1), answers)
        assert len(joined.collect()) == 40000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "isSkewJoin=true" in final or "skew=true" in final
    finally:
        for k in settings:
            spark.conf.unset(k)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
