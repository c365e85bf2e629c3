"""Connected components of a link table, by alternating star contractions.

A round points every node's larger neighbours at its smallest one, then every node
and its smaller neighbours at the smallest of those. Links only ever move towards
the smallest node of a component, and the rounds end when none moves. Each round is
two grouped minima, aggregated before their shuffle, joined back to the links; no
component is ever gathered in one place. Rounds are cut by reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import ensure_checkpoint_dir, work_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` have ``a > b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest node reachable) for every linked node
    but the roots. ``links`` holds two comparable columns of the same type, ``a`` and
    ``b``; loops, repeats and links with a null are ignored."""
    spark = links.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    now = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    before = None
    while True:
        rows, total = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (rows, total) == before or not rows:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = (rows, total)
        now = _small_star(_large_star(now).distinct()).distinct().checkpoint()
