"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards of bounded size and each shard gets a ball tree: a
complete binary tree whose nodes know the centre and radius of the vectors below. The
inner product of a query with anything in a ball is at most ``q·centre + |q|·radius``.
A block of queries descends a tree together; branches that cannot reach a query's
current k-th score are cut, and leaves are visited in the order of their bound.

The k-th score is shared between shards: every block first searches one shard, and the
k-th scores found there are where the search of all shards starts from. A shard's vectors
then travel once for many blocks, which pass by them one after the other.

Components are scaled and rounded down to whole numbers first, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.common import read_table
from reelmart.session import ensure_checkpoint_dir, work_root

SCALE, NEIGHBOURS, QUERY_STEP = 64, 20, 20
#: Vectors in a shard, queries in a block and vectors in a leaf, at most or about.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_384, 1024, 256
#: Blocks that one copy of a shard serves, which bounds the work of a task.
TURN_BLOCKS = 64
#: Score of an unused place, below every real one.
UNUSED = -2 ** 62


def node_ranges(rows: int) -> list[tuple[int, int]]:
    """Row ranges of a complete binary tree over ``rows`` sorted rows, root first."""
    ranges, level = [(0, rows)], [(0, rows)]
    while level[0][1] - level[0][0] > LEAF_ROWS:
        level = [half for a, b in level for half in ((a, (a + b) // 2), ((a + b) // 2, b))]
        ranges += level
    return ranges


def order_rows(x: np.ndarray) -> np.ndarray:
    """Row order that puts near vectors into the same half at every level of the tree."""
    order = np.arange(len(x))
    for a, b in node_ranges(len(x)):
        if b - a > 1:
            part = x[order[a:b]]
            far = part[((part - part.mean(0)) ** 2).sum(1).argmax()]
            other = part[((part - far) ** 2).sum(1).argmax()]
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(part @ (other - far), half)]
    return order


def balls(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and radii of the tree over ordered rows."""
    parts = [x[a:b] for a, b in node_ranges(len(x))]
    centres = np.stack([p.mean(0) for p in parts])
    return centres, np.array([np.sqrt(((p - c) ** 2).sum(1).max()) for p, c in zip(parts, centres)])


def search_tree(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, x: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` scores of each query within one tree and their ids; unused places have
    the score ``UNUSED``. ``floor`` is a score that a result must reach."""
    rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    best = np.full((len(queries), k), UNUSED)
    best_rank = np.full((len(queries), k), len(ids))
    if not len(ids):
        return best, np.zeros_like(best)
    centres, radii = balls(x)
    length = np.sqrt((queries ** 2).sum(1))
    bound = queries @ centres.T + length[:, None] * radii
    bound += 1e-9 * np.abs(bound) + 1e-6
    ranges = node_ranges(len(x))
    leaves = (len(ranges) + 1) // 2
    open_to = bound >= floor[:, None]
    for node in range(1, len(ranges)):
        open_to[:, node] &= open_to[:, (node - 1) // 2]
    reach = np.where(open_to, bound, -np.inf)[:, -leaves:]
    turn = np.argsort(-reach, axis=1, kind="stable")
    kth = floor.astype(np.float64)
    exact = np.abs(queries).max(initial=0) * np.abs(x).max(initial=0) * max(x.shape[1], 1) < 2 ** 53
    for step in range(leaves):
        leaf = turn[:, step]
        active = np.flatnonzero(reach[np.arange(len(queries)), leaf] >= kth)
        if not len(active):
            break
        for one in np.unique(leaf[active]):
            a, b = ranges[len(ranges) - leaves + one]
            rows = active[leaf[active] == one]
            score = (queries[rows] @ x[a:b].T if exact else
                     queries[rows].astype(np.int64) @ x[a:b].astype(np.int64).T).astype(np.int64)
            score[query_ids[rows][:, None] == ids[a:b]] = UNUSED
            held = np.concatenate([best[rows], score], 1)
            ranks = np.concatenate([best_rank[rows], np.broadcast_to(rank[a:b], score.shape)], 1)
            if held.shape[1] > 4 * k:  # keep what reaches the k-th score, ties included, before sorting
                edge = -np.partition(-held, k - 1, axis=1)[:, k - 1]
                width = max(k, int((held >= edge[:, None]).sum(1).max()))
                if width < held.shape[1]:
                    near = np.argpartition(-held, width - 1, axis=1)[:, :width]
                    held, ranks = np.take_along_axis(held, near, 1), np.take_along_axis(ranks, near, 1)
            first = np.lexsort((ranks, -held), axis=1)[:, :k]
            best[rows], best_rank[rows] = np.take_along_axis(held, first, 1), np.take_along_axis(ranks, first, 1)
        kth = np.maximum(kth, best[:, -1])
    return best, np.append(np.sort(ids), 0)[best_rank]


def _packed(rows: pd.DataFrame, order: bool) -> tuple[bytes, bytes]:
    """Ids and components of one shard or block as bytes."""
    x = np.array(rows["x"].tolist(), np.int64).reshape(len(rows), rows["size"].iloc[0])
    ids = rows["id"].to_numpy(np.int64)
    at = order_rows(x.astype(np.float64)) if order else np.arange(len(x))
    return ids[at].tobytes(), x[at].tobytes()


def _unpacked(ids: bytes, x: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    width = len(x) // max(len(ids), 1)
    return numbers, np.frombuffer(x, np.int64).reshape(len(numbers), width).astype(np.float64)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``size`` and whole-number components ``x`` of every usable vector."""
    usable = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale)).alias("x"))
            .groupBy("id").agg(F.min("x").alias("x")).withColumn("size", F.size("x")))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                             vector_col: str = "embedding", k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other vectors for
    every vector that ``is_query`` (a condition on ``id``) holds for.

    Ties go to the smaller id. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without id. A repeated id counts once, with its
    smallest vector. Vectors are compared with those of their own length. Inner products
    must lie within 62 bits. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    whole = whole_vectors(vectors, id_col, vector_col, scale).checkpoint()
    shards = max(1, -(-whole.count() // SHARD_ROWS))

    def grouped(rows: DataFrame, count: int, name: str, order: bool) -> DataFrame:
        def pack(part: pd.DataFrame) -> pd.DataFrame:
            ids, x = _packed(part, order)
            return pd.DataFrame({"size": [part["size"].iloc[0]], name: [part[name].iloc[0]],
                                 f"{name}_ids": [ids], f"{name}_x": [x]})
        dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        return dealt.groupBy("size", name).applyInPandas(
            pack, f"size int, {name} int, {name}_ids binary, {name}_x binary")

    queries = whole.where(is_query)
    count = max(1, -(-queries.count() // BLOCK_ROWS))
    blocks = grouped(queries, count, "block", False)
    trees = grouped(whole, shards, "shard", True).checkpoint()

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, q), (own, x) = _unpacked(row["block_ids"], row["block_x"]), _unpacked(row["shard_ids"], row["shard_x"])
                best, _ = search_tree(q, ids, np.full(len(q), float(UNUSED)), x, own, k)
                yield pa.RecordBatch.from_pydict({**{c: [row[c]] for c in ("size", "block", "block_ids", "block_x")},
                                                  "floor": [best[:, -1].tobytes()]},
                                                 schema=pa.schema([("size", pa.int32()), ("block", pa.int32()), (
                                                     "block_ids", pa.binary()), ("block_x", pa.binary()), ("floor", pa.binary())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, own, x = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, held = _unpacked(row["ids"], row["x"])
                if row["block"] < 0:  # a shard comes before the blocks that search it
                    place, own, x = (row["size"], row["shard"]), ids, held
                elif place == (row["size"], row["shard"]):
                    best, found = search_tree(held, ids, np.frombuffer(row["floor"], np.int64).astype(np.float64), x, own, k)
                    at, rank = np.nonzero(best > UNUSED)
                    yield pa.RecordBatch.from_pydict({"query_id": ids[at], "vec_id": found[at, rank], "score": best[at, rank]})

    home = blocks.withColumn("shard", F.pmod("block", F.lit(shards)).cast("int"))
    started = home.join(trees, ["size", "shard"], "left")
    # A block whose first shard holds no vector of its length starts without a score.
    empty = F.lit(b"")
    started = started.withColumns({c: F.coalesce(c, empty) for c in ("shard_ids", "shard_x")})
    floors = started.mapInArrow(first_scores, "size int, block int, block_ids binary, block_x binary, floor binary")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = floors.select("size", every(shards).alias("shard"), F.floor(F.col("block") / TURN_BLOCKS).cast("int").alias("turn"),
                          "block", F.col("block_ids").alias("ids"), F.col("block_x").alias("x"), "floor")
    searched = trees.select("size", "shard", every(-(-count // TURN_BLOCKS)).alias("turn"), F.lit(-1).alias("block"),
                            F.col("shard_ids").alias("ids"), F.col("shard_x").alias("x"), F.lit(b"").alias("floor"))
    place = ["size", "shard", "turn"]
    passing = searched.unionByName(asked).repartition(*place).sortWithinPartitions(*place, "block")
    found = passing.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most similar vectors for one embedding in twenty, against all of them."""
    return nearest_by_inner_product(read_table(spark, tables_dir, "embeddings"), F.col("id") % QUERY_STEP == 0)
