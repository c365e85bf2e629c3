"""Mixing sources to target weights by a proportionate-fair schedule.

Each source's documents are put in a random but fixed order and cut into blocks of
equal text size. The ``i``-th block of a source with weight ``w`` may be placed from
slot ``i/w`` on and must be placed by slot ``(i+1)/w``; taking the released block with
the earliest deadline for each slot meets every deadline, so at any point of the mix a
source is less than one block away from its target share.

Weights are taken exactly, as whole numbers in the same proportions. Their sum is the
length of a cycle, after which the schedule repeats, so only one cycle is scheduled, or the
whole mix where that is shorter; every block's slot follows by arithmetic, on the cluster.
No document is dropped or repeated: when a source has no block left, the others go on in
the proportions of their weights, counted anew from there.
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Mapping
from fractions import Fraction
from numbers import Real

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.common import free_name, read_table

#: Bytes of text in a block, slots in a row of the plan, and documents ordered together.
BLOCK_BYTES, ROW_SLOTS, GROUP_ROWS = 64 << 10, 1024, 4096


def whole_weights(weights: Mapping[str, Real]) -> dict[str, int]:
    """The smallest whole numbers in exactly the proportions of ``weights``, as they are printed.

    Sources without weight are left out, unless no source has any: then all get the same."""
    exact = {k: Fraction(str(w)) for k, w in weights.items() if w > 0} or dict.fromkeys(weights, Fraction(1))
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {k: int(w * scale) for k, w in exact.items()}
    common = math.gcd(*whole.values())
    return {k: w // common for k, w in whole.items()}


def schedule_cycle(shares: Mapping[str, int], blocks: Mapping[str, int] | None = None) -> dict[str, list[int]]:
    """The slots of one cycle that each source gets, earliest deadline first. With ``blocks``
    the schedule ends early, once a source has placed that many."""
    length, given = sum(shares.values()), {source: [] for source in shares}
    # A source's next block waits for its release, then for the earliest deadline.
    waiting, ready = [(0, source) for source in sorted(shares)], []
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(given[source]) + 1) * length // shares[source]), source))
        source = heapq.heappop(ready)[1]
        given[source].append(slot)
        placed = len(given[source])
        if blocks and placed == blocks[source]:
            break
        heapq.heappush(waiting, (placed * length // shares[source], source))
    return given


def schedule_phases(blocks: Mapping[str, int], weights: Mapping[str, Real]) -> list[tuple]:
    """Rows (source, first block, end block, first slot, cycle length, slots in cycle).

    A phase ends when a source has placed its last block."""
    left = {s: n for s, n in blocks.items() if n > 0}
    done, start, rows = dict.fromkeys(left, 0), 0, []
    while left:
        shares = whole_weights({s: weights[s] for s in left})
        slots = schedule_cycle(shares, left)
        length = sum(map(len, slots.values()))
        # Whole cycles that leave every source a block, then the slots up to the first last block.
        cycles = min((left[s] - 1) // n for s, n in shares.items())
        rest = {s: left[s] - cycles * n for s, n in shares.items()}
        end = 1 + min(slots[s][n - 1] for s, n in rest.items() if n <= len(slots[s]))
        for source in sorted(shares):
            placed = cycles * shares[source] + bisect.bisect_left(slots[source], end)
            if placed:
                rows.append((source, done[source], done[source] + placed, start, length, slots[source]))
            done[source] += placed
            left[source] -= placed
        left = {s: n for s, n in left.items() if n}
        start += cycles * length + end
    return rows


def with_mix_slots(docs: DataFrame, weights: Mapping[str, Real] | None = None, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source", slot: str = "slot", place: str = "place",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``slot``, the mix slot of the document's block, and ``place``, the
    byte position within its source, which orders the documents of a slot.

    ``weights`` gives each source's share of the mixed text, by default the same for all;
    sources it leaves out get the mean of those given. A null source counts as an empty
    name, a null text as empty. Repeated rows keep their own places. The calling process sees
    the table of sources and one cycle of the schedule, or a number for each block of the mix
    where the weights do not repeat within it. Columns of ``docs`` named as ``slot`` or
    ``place`` are replaced.
    """
    docs = docs.drop(slot, place)
    names = {k: free_name(docs, f"mix_{k}_") for k in (
        "source", "size", "hash", "group", "before", "groups", "end", "of", "first", "until", "start", "length", "taken",
        "planned", "phase", "row", "slots")}
    source, size, order, group = (F.col(names[k]) for k in ("source", "size", "hash", "group"))
    sized = docs.withColumns({
        names["source"]: F.coalesce(F.col(source_col).cast("string"), F.lit("")),
        names["size"]: (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint"),
        names["hash"]: F.xxhash64(F.col(id_col), F.lit("mix"))})
    totals = sized.groupBy(source).agg(F.sum(size), F.count(F.lit(1))).collect()
    given = dict(weights or {})
    usual = sum(Fraction(str(w)) for w in given.values()) / len(given) if given else 1
    phases = schedule_phases({s: -(-total // block_bytes) for s, total, _ in totals},
                             {s: given.get(s, usual) for s, _, _ in totals})
    spark = docs.sparkSession
    groups = spark.createDataFrame([(s, -(-rows // GROUP_ROWS)) for s, _, rows in totals],
                                   f"{names['source']} string, {names['groups']} bigint")
    grouped = (sized.join(F.broadcast(groups), names["source"])
               .withColumn(names["group"], F.pmod(F.shiftright(order, 8), F.col(names["groups"]))))
    sums = grouped.groupBy(source, group).agg(F.sum(size).alias(names["end"]))
    # One row for each few thousand documents of a source.
    before = sums.select(source, group, (F.sum(names["end"]).over(
        Window.partitionBy(source).orderBy(group)) - F.col(names["end"])).alias(names["before"]))
    within = Window.partitionBy(source, group).orderBy(order, F.col(id_col), size).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (grouped.withColumn(place, F.sum(size).over(within) - size)
              .join(before, [names["source"], names["group"]])
              .withColumn(place, F.col(place) + F.col(names["before"])))
    spans = spark.createDataFrame([(*phase[:5], len(phase[5])) for phase in phases],
                                  "{of} string, {first} bigint, {until} bigint, {start} bigint, {length} bigint, {taken} bigint".format(**names))
    plan = spark.createDataFrame(
        [(source, first, at // ROW_SLOTS, slots[at:at + ROW_SLOTS])
         for source, first, _, _, _, slots in phases for at in range(0, len(slots), ROW_SLOTS)],
        "{planned} string, {phase} bigint, {row} bigint, {slots} array<bigint>".format(**names))
    block = F.floor(F.col(place) / block_bytes)
    at = block - F.col(names["first"])
    turn = at % F.col(names["taken"])
    return (placed.join(F.broadcast(spans), (source == F.col(names["of"])) & (block >= F.col(names["first"])) & (block < F.col(names["until"])))
            .join(F.broadcast(plan), (source == F.col(names["planned"])) & (F.col(names["first"]) == F.col(names["phase"]))
                  & (F.floor(turn / ROW_SLOTS) == F.col(names["row"])))
            .withColumn(slot, F.col(names["start"]) + F.floor(at / F.col(names["taken"])) * F.col(names["length"])
                        + F.get(names["slots"], (turn % ROW_SLOTS).cast("int")))
            .select(*docs.columns, slot, place))


def mix_sources(docs: DataFrame, weights: Mapping[str, Real] | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", keep_order: bool = False) -> DataFrame:
    """All of ``docs``, its columns as they were, sorted into the mixed order across and
    within partitions.

    Spark reads several files back in an order of its own. With ``keep_order`` the columns
    ``mix_slot`` and ``mix_place`` are added, and sorting by them restores the mixed order."""
    slot, place = ("mix_slot", "mix_place") if keep_order else (free_name(docs, "mix_slot"), free_name(docs, "mix_place"))
    mixed = with_mix_slots(docs, weights, id_col, text_col, source_col, slot, place)
    ordered = mixed.repartitionByRange(slot, place).sortWithinPartitions(slot, place)
    return ordered if keep_order else ordered.drop(slot, place)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes in a mix that gives every source the same share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_mix_slots(docs).select("doc_id", "source", "slot", "place")
