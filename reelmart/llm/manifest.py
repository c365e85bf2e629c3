"""A Merkle manifest of a dataset, with a proof for every row.

Rows are leaves. The leaves of a group (say, a language) are hashed in runs of ``ARITY``
until one node remains, the group's subroot, and the subroots are hashed the same way
into the root. Every parent retains copies of its hash state, one from before each child
slot. To see what a changed row does to the root, the matching state is resumed with the
replacement and the siblings to its right; those to its left are never hashed again.

A tree is cut into subtrees of ``HEIGHT`` levels, one row each. The roots of one layer of
subtrees are the leaves of the next, so no task ever holds more than a bounded subtree
and each layer is a small fraction of the one below. On the way back down every subtree
learns the siblings above it, once for all its leaves. Only digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import read_table
from reelmart.operators.ordering import with_positions
from reelmart.session import ensure_checkpoint_dir, work_root

#: Children of a node, and levels of a subtree.
ARITY, HEIGHT = 2, 8

_SIBLINGS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_SIBLINGS_DDL = "array<struct<before: string, after: string>>"


def levels_above(leaves: int) -> int:
    """Levels of parents until ``leaves`` nodes have become one."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


class HashTree:
    """``height`` levels of parents over some digests, with their retained hash states."""

    def __init__(self, digests: Sequence[str], height: int) -> None:
        self.levels, self.states = [list(digests)], []
        for _ in range(height):
            parents, retained = [], []
            for first in range(0, len(self.levels[-1]), ARITY):
                state, before = hashlib.sha256(), []
                for child in self.levels[-1][first:first + ARITY]:
                    before.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
                retained.append(before)
            self.levels.append(parents)
            self.states.append(retained)

    def siblings(self, place: int) -> list[dict[str, str]]:
        """The digests beside each node on the way up from leaf ``place``."""
        out = []
        for level in self.levels[:-1]:
            first = place - place % ARITY
            out.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1:first + ARITY])})
            place //= ARITY
        return out

    def fold(self, place: int, replacement: str) -> str:
        """The top digest if leaf ``place`` were ``replacement``."""
        for level, states in zip(self.levels, self.states):
            parent, slot = divmod(place, ARITY)
            replacement = resume(states[parent][slot], replacement, "".join(level[place + 1:(parent + 1) * ARITY]))
            place = parent
        return replacement


def resume(state, replacement: str, after: str) -> str:
    """The parent's digest from its state before a slot, the slot's new content and what follows."""
    state = state.copy()
    state.update((replacement + after).encode())
    return state.hexdigest()


def _subtrees(nodes: DataFrame, height: int) -> DataFrame:
    """One row per subtree of ``nodes`` (``tree``, ``place``, ``total`` and ``node``), leaves in order."""
    # One key of both parts: rows that a join has dealt by tree alone are dealt anew.
    return (nodes.groupBy(F.struct("tree", F.floor(F.col("place") / ARITY ** height).alias("place")).alias("at"))
            .agg(F.first("total").alias("total"), F.lit(height).alias("height"),
                 F.sort_array(F.collect_list(F.struct("place", "node"))).alias("nodes")).select("at.*", "total", "height", "nodes"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One subtree at a time, which bounds the memory of its Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _digests(row: dict) -> HashTree:
    return HashTree([n["node"]["digest"] for n in row["nodes"]], min(row["height"], levels_above(row["total"])))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root of every subtree, as a leaf of the next layer."""
    for row in _rows(batches):
        yield pa.RecordBatch.from_pydict({
            "tree": [row["tree"]], "place": [row["place"]], "total": [-(-row["total"] // ARITY ** row["height"])],
            "digest": [_digests(row).levels[-1][0]]})


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings above every leaf of a subtree, those above the subtree included."""
    for row in _rows(batches):
        tree, places = _digests(row), [n["place"] for n in row["nodes"]]
        yield pa.RecordBatch.from_pydict({
            "tree": [row["tree"]] * len(places), "place": places,
            "above": pa.array([tree.siblings(i) + row["above"] for i in range(len(places))], _SIBLINGS)})


def _climb(nodes: DataFrame, most: int, height: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root (``tree``, ``digest``) of trees of up to ``most`` leaves, and all layers of subtrees."""
    layers = []
    while True:
        layers.append(_subtrees(nodes, height).checkpoint())
        tops = layers[-1].mapInArrow(_tops, "tree string, place bigint, total bigint, digest string")
        most = -(-most // ARITY ** height)
        if most <= 1:
            return tops.select("tree", "digest"), layers
        nodes = tops.select("tree", "place", "total", F.struct("digest").alias("node"))


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``above`` (``tree``, ``place``, siblings) for the subtrees of the lowest layer, from that of the highest."""
    for layer in reversed(layers[1:]):
        above = layer.join(above, ["tree", "place"]).mapInArrow(
            _paths, f"tree string, place bigint, above {_SIBLINGS_DDL}")
    return above


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof and folded root of every row of the lowest layer."""
    for row in _rows(batches):
        tree, nodes = _digests(row), [n["node"] for n in row["nodes"]]
        higher = [(hashlib.sha256(s["before"].encode()), s["after"]) for s in row["above"]]
        folded = []
        for place, node in enumerate(nodes):
            digest = tree.fold(place, node["digest"] if node["replaced"] is None else node["replaced"])
            for state, after in higher:
                digest = resume(state, digest, after)
            folded.append(digest)
        yield pa.RecordBatch.from_pydict({
            "tree": [row["tree"]] * len(nodes), "id": pa.array([n["id"] for n in nodes], pa.int64()),
            "leaf": [n["digest"] for n in nodes],
            "proof": pa.array([tree.siblings(i) + row["above"] for i in range(len(nodes))], _SIBLINGS),
            "folded_root": folded})


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of columns, each as its length in bytes, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(rows: DataFrame, leaf: Column, group: Column, replaced: Column | None = None,
                   id_col: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root`` of every row.

    ``leaf`` is a row's digest, ``group`` the subtree it belongs to. Leaves ascend by id
    within a group, groups by name in byte order; a null id or group comes first. ``proof``
    lists the digests before and after each node from the leaf to the root. ``folded_root``
    is the root that the proof gives for ``replaced``, a digest, or for the leaf itself
    where that is null.

    Repeated rows are leaves of their own, rows that repeat an id are ordered by digest,
    and an empty table gives no rows.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    name = group.cast("string")
    leaves = rows.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.col(id_col).cast("bigint").alias("id"), leaf.alias("digest"),
        (F.lit(None) if replaced is None else replaced).cast("string").alias("replaced"))
    placed = with_positions(leaves, ["tree", "id", "digest", "replaced"], "at")
    # One row for each group of rows, counted before it is shuffled.
    sizes = placed.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("total")).checkpoint()
    trees, most = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("total"), F.lit(0))).first()
    nodes = placed.join(sizes, "tree").select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "total", F.struct("id", "digest", "replaced").alias("node"))
    subroots, layers = _climb(nodes, most, height)
    subroots = subroots.checkpoint()
    ordered = with_positions(subroots, ["tree"], "place")
    root, upper = _climb(ordered.select(F.lit("").alias("tree"), "place", F.lit(trees).cast("bigint").alias("total"),
                                        F.struct("digest").alias("node")), trees, height)
    # The top subtree has nothing above it; its leaves are the groups' subroots.
    start = F.lit(0).cast("bigint").alias("place"), F.array().cast(_SIBLINGS_DDL).alias("above")
    over = _descend([upper[0], *upper], upper[-1].select("tree", *start)).drop("tree")
    top = root.first()
    over = ordered.join(over, "place").select(
        "tree", F.col("digest").alias("subroot"), F.lit(top and top["digest"]).cast("string").alias("root"), "above").checkpoint()
    above = _descend(layers, over.select("tree", start[0], "above"))
    proven = layers[0].join(above, ["tree", "place"]).mapInArrow(
        _prove, f"tree string, id bigint, leaf string, proof {_SIBLINGS_DDL}, folded_root string")
    return proven.join(over.drop("above"), "tree").select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", "folded_root")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the manifest, and whether its proof notices a changed length.

    The length of about one document in seven is raised by one, as if it had been tampered with."""
    docs = read_table(spark, tables_dir, "documents")
    fields = lambda n_chars: leaf_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, fields(F.try_add("n_chars", F.lit(1))))
    manifest = build_manifest(docs, fields(F.col("n_chars")), F.col("lang"), tampered)
    siblings = F.flatten(F.transform("proof", lambda s: F.array(s["before"], s["after"])))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
