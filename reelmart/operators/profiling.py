"""Table profiling: summary statistics, exact and approximate quantiles, column inventory.

Per-column statistics come from one global aggregate (partial aggregates in every
task, a tiny final merge), unpivoted into one row per column afterwards. Exact
quantiles never gather a column's values in one place: values are counted,
range-sorted, given cumulative ranks (see :mod:`reelmart.operators.ordering`)
and the few rows covering the wanted ranks are picked out with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelmart.functions.numbers import number_text
from reelmart.operators.ordering import with_cumulative

QUARTILES = (0.25, 0.5, 0.75)


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def _unpivot_structs(df: DataFrame, structs: list) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: non-null count; for numeric columns mean and sample
    standard deviation (null below two values); min and max as text (numbers in
    plain decimal, text by code point order)."""
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        numeric = _is_numeric(df, c)
        aggs += [
            F.count(col).alias(f"n{i}"),
            (F.avg(col.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(col.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        to_text = number_text if _is_numeric(df, c) else (lambda x: x)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
            to_text(F.col(f"lo{i}")).cast("string").alias("min"),
            to_text(F.col(f"hi{i}")).cast("string").alias("max")))
    return _unpivot_structs(wide, structs)


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-null value of the listed columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def value_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``value``, ``w`` (how often it occurs) and ``start`` (rows before it in
    column and value order) of every distinct non-null value. Pinned, so ``df`` is read once."""
    counted = _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
    return with_cumulative(counted, ["column_name", "value"], "w", "start").checkpoint(eager=True)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact, linearly interpolated quantiles per column: for ``n`` non-null
    values sorted ascending, quantile ``p`` interpolates between the values at
    0-based ranks ``floor(p*(n-1))`` and ``ceil(p*(n-1))``.

    Returns ``(column_name, p, q)`` for every column with at least one value.
    """
    return quantiles_of_ranks(value_ranks(df, columns), probs)


def quantiles_of_ranks(ranked: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """As :func:`exact_quantiles`, from :func:`value_ranks`: one pass gives each column's
    first rank and size, and one broadcast join with the few wanted ranks picks the values
    that cover them."""
    spark = ranked.sparkSession
    # One row per column: where its run of ranks begins and how many values it has.
    firsts = ranked.groupBy("column_name").agg(F.min("start").alias("first"), F.sum("w").alias("n"))
    probs_df = spark.createDataFrame([(float(p),) for p in probs], "p double")
    targets = (firsts.crossJoin(F.broadcast(probs_df))
               .withColumn("pos", F.col("p") * (F.col("n") - 1))
               .withColumn("lo", F.floor("pos").cast("bigint"))
               .withColumn("g_lo", F.col("first") + F.col("lo"))
               .withColumn("g_hi", F.col("first") + F.ceil("pos").cast("bigint"))
               .select("column_name", "p", "pos", "lo", "g_lo", "g_hi"))
    t, r = targets.alias("t"), ranked.alias("r")

    def covers(rank: str):
        return (F.col("r.start") <= F.col(rank)) & (F.col(rank) < F.col("r.start") + F.col("r.w"))

    cond = ((F.col("r.column_name") == F.col("t.column_name")) & (covers("t.g_lo") | covers("t.g_hi")))
    picked = r.join(F.broadcast(t), cond).groupBy(
        F.col("t.column_name").alias("column_name"), F.col("t.p").alias("p"),
        F.col("t.pos").alias("pos"), F.col("t.lo").alias("lo")).agg(
        F.max(F.when(covers("t.g_lo"), F.col("r.value"))).alias("v_lo"),
        F.max(F.when(covers("t.g_hi"), F.col("r.value"))).alias("v_hi"))
    return picked.select(
        "column_name", "p",
        (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per
    numeric column (all null for a column without values).

    Everything is derived from the counts of distinct values, so ``df`` is read once."""
    ranked = value_ranks(df, columns)
    w, value = F.col("w"), F.col("value")
    totals = ranked.groupBy("column_name").agg(
        F.sum("w").alias("count"), (F.sum(w * value) / F.sum("w")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    # One row for each column, so small enough to broadcast.
    spread = (ranked.join(F.broadcast(totals.select("column_name", "mean")), "column_name").groupBy("column_name")
              .agg(F.sum(w * (value - F.col("mean")) ** 2).alias("squares")))
    pivoted = quantiles_of_ranks(ranked, QUARTILES).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
          for p, name in zip(QUARTILES, ("q25", "q50", "q75"))])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(totals, "column_name", "left").join(spread, "column_name", "left").join(pivoted, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("stddev"),
                    "min", "q25", "q50", "q75", "max"))


def approximate_profile(df: DataFrame, columns: Sequence[str], accuracy: int = 1000,
                        rsd: float = 0.02) -> DataFrame:
    """Exact count, approximate quartiles (rank error about ``1/accuracy`` of n)
    and approximate distinct count (relative standard deviation ``rsd``) per
    column, from mergeable sketches of bounded size."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{i}"),
                 F.approx_count_distinct(v, rsd).alias(f"d{i}")]
    wide = df.agg(*aggs)
    return _unpivot_structs(wide, [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
        F.col(f"d{i}").cast("bigint").alias("distinct")) for i, c in enumerate(columns)])


def column_info(df: DataFrame) -> DataFrame:
    """Each column's Spark type name and non-null count, beside the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"n{i}")
                                                 for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    return _unpivot_structs(wide, [F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f"n{i}").cast("bigint").alias("non_null"), F.col("_rows").cast("bigint").alias("rows"))
        for i, f in enumerate(df.schema.fields)])
