"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from reelmart.plans import credits, profiles
from reelmart.plans.details import trusted_details
from reelmart.plans.reference_sql import load_sql
from reelmart.plans.schemas import DETAIL_NUMERIC_COLUMNS
from pyspark.sql import functions as F
from support import duckdb_connection


def test_candidate_id_count(spark, sf001):
    got = credits.approx_candidate_id_count(spark, sf001).first()
    exact = duckdb_connection(sf001).execute(load_sql("_approx_candidate_id_count_exact")).fetchone()
    assert abs(got.candidate_ids - exact[0]) <= 0.02 * exact[0]
    assert (got.passing_rows, got.data_rows) == (exact[1], exact[2])


def test_details_profile_ranks(spark, sf001):
    trusted = trusted_details(spark, sf001).cache()
    profile = {r.column_name: r for r in profiles.approx_details_profile(spark, sf001).collect()}
    for c in DETAIL_NUMERIC_COLUMNS:
        values = sorted(r[0] for r in trusted.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect())
        n = len(values)
        row = profile[c]
        assert row["count"] == n
        assert abs(row.distinct - len(set(values))) <= 0.05 * len(set(values))
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_films_per_country(spark, sf001):
    got = {r.country: r for r in profiles.approx_films_per_country(spark, sf001).collect()}
    trusted = trusted_details(spark, sf001).where("Title IS NOT NULL AND Country IS NOT NULL AND imdbID IS NOT NULL")
    pairs = trusted.select("imdbID", F.explode(F.split("Country", ", ", -1)).alias("country"))
    exact = {r.country: r for r in pairs.groupBy("country").agg(
        F.count_distinct("imdbID").alias("films"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(got) == set(exact)
    for k, r in exact.items():
        assert got[k].rows == r.rows and abs(got[k].films - r.films) <= 0.05 * r.films
