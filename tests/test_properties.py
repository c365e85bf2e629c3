"""Properties of the operators and jobs on the landed tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators.ordering import assign_batches, with_earlier, with_positions
from reelmart.plans import credits, keys, marts
from reelmart.plans.details import trusted_details
from reelmart.plans.schemas import STARS


def test_positions_equal_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.lit("x").alias("v"))
    got = with_positions(df.repartition(13), ["k"], "pos", partitions=7)
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy("k")) - 1)
    assert got.select("k", "pos").exceptAll(expected.select("k", "pos")).count() == 0
    assert got.select("pos").distinct().count() == 5000


def test_batches_of_100(spark):
    for n, sizes in ((0, []), (100, [100]), (250, [100, 100, 50])):
        df = spark.range(0, n).withColumnRenamed("id", "k")
        counts = assign_batches(df, ["k"], 100).groupBy("batch").count().orderBy("batch").collect()
        assert [r["count"] for r in counts] == sizes
        assert [r["batch"] for r in counts] == list(range(1, len(sizes) + 1))


def test_fact_joined_to_dimension_restores_rows(spark, odd):
    trusted = trusted_details(spark, odd)
    for star, spec in STARS.items():
        fact, dim = marts.star_frames(trusted, star)
        ids = dim.select("DirectorId").collect()
        assert sorted(r[0] for r in ids) == list(range(len(ids)))
        joined = fact.join(dim, "DirectorId").select(*spec["fact"], "Director")
        kept = trusted.where(" AND ".join(f"{c} IS NOT NULL" for c in spec["required"])).select(*spec["fact"], "Director")
        assert joined.exceptAll(kept).count() == 0 and kept.exceptAll(joined).count() == 0


def test_bridge_rows_equal_list_lengths(spark, odd):
    trusted = trusted_details(spark, odd).where("Title IS NOT NULL AND Country IS NOT NULL")
    expected = trusted.select(F.sum(F.size(F.split("Country", ", ", -1)))).first()[0]
    assert marts.country_bridge(spark, odd).count() == expected


def test_adjacent_slices_neither_overlap_nor_skip(spark, odd):
    entries = keys.key_list_entries(spark, odd)
    total = entries.count()
    a = keys.key_slice(spark, odd, 0, 300)
    b = keys.key_slice(spark, odd, 300, total + 50)
    assert a.count() + b.count() == total
    assert a.join(b, "position").count() == 0


def test_token_filter_rows_are_a_subset_of_substring_rows(spark, odd):
    fields = credits.split_lines_frame(credits.credit_lines(spark, odd), keep=["file_name", "line_no"])
    token = fields.where(credits.genre_token_test())
    substring = fields.where(credits.genre_substring_test())
    assert token.exceptAll(substring).count() == 0


def test_collected_batches_are_full_except_last(spark, odd):
    collected = keys.collect_details(spark, odd)
    sizes = [r["count"] for r in collected.groupBy("batch").count().orderBy("batch").collect()]
    assert all(s == 100 for s in sizes[:-1]) and 0 < sizes[-1] <= 100


def test_exact_quantiles_with_a_hot_value(spark):
    from reelmart.operators.profiling import numeric_profile
    import statistics
    # One value holds a third of the rows; the rest are spread out.
    values = [5.0] * 3000 + [float(i % 997) for i in range(6000)]
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double")
    rows = {r.column_name: r for r in numeric_profile(df, ["x", "y"]).collect()}
    ordered = sorted(values)
    n = len(ordered)

    def interpolated(p):
        pos = p * (n - 1)
        lo, hi = int(pos), min(int(pos) + 1, n - 1)
        return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])

    x = rows["x"]
    assert x["count"] == n and abs(x.mean - statistics.fmean(values)) < 1e-9
    assert (x.q25, x.q50, x.q75) == (interpolated(0.25), interpolated(0.5), interpolated(0.75))
    y = rows["y"]
    assert y["count"] == 0 and y.q50 is None and y.mean is None


def test_latest_per_key_with_a_hot_key(spark):
    from reelmart.operators.enrichment import latest_per_key
    # A third of the answers belong to one key.
    rows = [("hot", i, f"v{i}") for i in range(3000)] + [(f"k{i % 500}", i, f"w{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, ts long, value string").repartition(16)
    got = {r.key: (r.ts, r.value) for r in latest_per_key(df, ["key"], ["ts"]).collect()}
    assert got["hot"] == (2999, "v2999")
    assert len(got) == 501 and got["k7"] == (5507, "w5507")


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_earlier_value_is_handed_from_partition_to_partition(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice([None, 1, 1, 1, 1, 2, 3]), i, rng.choice([None, None, i])) for i in range(400)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g int, t int, v int")
        found = {(r.g, r.t): r.earlier for r in with_earlier(df, ["g"], ["t"], F.col("v"), "earlier").collect()}
        assert with_earlier(df.limit(0), ["g"], ["t"], F.col("v"), "earlier").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == {(g, t): max((v for h, s, v in rows if h == g and s < t and v is not None), default=None) for g, t, _ in rows}
