"""Row numbering, batching, slicing and previews.

Global numbering is distributed: rows are range-partitioned and sorted on the
ordering key, the result is checkpointed so the partitioning cannot change
between evaluations (range bounds are sampled), each row's index within its
partition comes from ``monotonically_increasing_id`` (documented to hold the
partition index in the upper 31 bits and the record number in the lower 33),
and a broadcast table of per-partition start offsets, one row per partition,
turns it into a global position. No step moves all rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.text import ColumnOrName, _col

_RECORD_BITS = 33


def sort_and_pin(df: DataFrame, order_by: Sequence[ColumnOrName], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_by`` and checkpoint the result
    (to ``spark.checkpoint.dir``), so later reads see the same partitions in the
    same order.

    Without ``partitions`` the shuffle uses the session's partition count and
    adaptive execution may merge neighbouring ranges to its target size, which
    keeps the global order.
    """
    keys = [_col(c) for c in order_by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys).checkpoint(eager=True)


def with_positions(df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of every row in the order ``order_by``.

    Equal to ``row_number() over (order by ...) - 1`` where the order is total;
    among exact ties positions are still unique.
    """
    pinned = sort_and_pin(df, order_by, partitions)
    tagged = pinned.select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), _RECORD_BITS)).alias("_local"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition: a bounded table, safe to order in one task and to broadcast.
    offsets = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def with_cumulative(df: DataFrame, order_by: Sequence[ColumnOrName], weight: ColumnOrName,
                    name: str = "cumulative", partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``weight`` over all rows that come before each row
    in the order ``order_by`` (so the first row gets 0)."""
    pinned = sort_and_pin(df.withColumn("_w", _col(weight).cast("bigint")), order_by, partitions)
    tagged = pinned.withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*[_col(c) for c in order_by]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum("_w").over(within) - F.col("_w"))
    counts = tagged.groupBy("_part").agg(F.sum("_w").alias("_rows"))
    offsets = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset", "_w"))


def with_earlier(df: DataFrame, group: Sequence[str], order_by: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``, the latest non-null ``value`` among the rows before each row in its
    ``group``, in ascending order of ``order_by`` (null where there is none).

    Each range partition looks back by itself. What its first group needs from before is
    handed over: the table of partition ends has two rows for each partition, so a group
    that fills many partitions is never gathered in one task.
    """
    pinned = sort_and_pin(df.withColumn("_value", value), [*group, *order_by])
    tagged = pinned.withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy(*group, "_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn(name, F.last("_value", ignorenulls=True).over(before))
    ends = tagged.groupBy("_part").agg(
        F.min(F.struct(*group)).alias("_asks"),
        F.max(F.when(F.col("_value").isNotNull(), F.struct(F.struct(*group).alias("g"), F.struct(*order_by).alias("o"),
                                                           F.col("_value").alias("v")))).alias("_held"))
    handed = (ends.select("_part", F.lit(0).alias("_turn"), F.col("_asks").alias("_group"), F.lit(None).alias("_given"))
              .unionByName(ends.select("_part", F.lit(1).alias("_turn"), F.col("_held.g").alias("_group"), F.col("_held.v").alias("_given"))))
    so_far = Window.partitionBy("_group").orderBy("_part", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    handed = handed.withColumn("_given", F.last("_given", ignorenulls=True).over(so_far)).where("_turn = 0")
    return (local.join(F.broadcast(handed.drop("_turn")), "_part")
            .withColumn(name, F.coalesce(name, F.when(F.struct(*group).eqNullSafe(F.col("_group")), F.col("_given"))))
            .drop("_value", "_part", "_group", "_given"))


def assign_ids(df: DataFrame, order_by: Sequence[ColumnOrName], id_name: str,
               partitions: int | None = None) -> DataFrame:
    """A unique, dense long id per row, from 0, in the order ``order_by``."""
    return with_positions(df, order_by, id_name, partitions)


def batch_number(position: ColumnOrName, size: int = 100) -> Column:
    """Batch of a 0-based position: consecutive groups of ``size``, numbered from 1."""
    return (F.floor(_col(position) / F.lit(size)) + 1).cast("int")


def assign_batches(df: DataFrame, order_by: Sequence[ColumnOrName], size: int = 100,
                   seq: str = "seq", batch: str = "batch") -> DataFrame:
    """Number rows from 0 in ``order_by`` order and group them into batches of
    ``size``; only the last batch can be short."""
    numbered = with_positions(df, order_by, seq)
    return numbered.withColumn(batch, batch_number(seq, size))


def slice_positions(df: DataFrame, position: str, start: int, stop: int) -> DataFrame:
    """Rows with ``start <= position < stop`` (zero-based, half-open); a stop
    past the end is allowed."""
    return df.where((F.col(position) >= F.lit(start)) & (F.col(position) < F.lit(stop)))


def preview(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k: each task keeps ``n`` rows)."""
    return df.orderBy(*[_col(c) for c in order_by]).limit(n)
