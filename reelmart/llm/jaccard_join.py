"""Texts that share nearly all of their word n-grams, found with a count-vector R-tree.

A text's distinct n-grams are hashed into ``GROUPS`` groups, and the number in each group
makes it a point. Two texts share at most the sum of the smaller count of every group. In
an R-tree over such points the largest counts below a node bound the overlap with anything
in it, so whole branches are left out. Pairs that pass the bound are verified on the n-grams.

Unrelated texts of one length lie close together as points, so one tree over all of them
would leave out little. Texts therefore meet first in lists. Put the n-grams of two texts on
a circle in the order of their hashes: if ``s`` percent of the union are shared, the others
cut the circle into so few arcs that one holds at least ``s / (100 - s)`` shared n-grams
in a row. Each text names a few short runs of neighbouring n-grams, picked by hash so that
both texts pick the same one in such an arc. No pair is lost, and common words or passages
alone do not bring texts together.

A list of thousands of edited copies is not paired up: its members are first compared with
one of them, its hub. Texts that share a hub and then still belong to several components are
searched with a tree, which names just enough pairs to show which texts may belong together.
The n-grams of those are brought together once, and only links that join components leave.
So the rows that pass between steps grow with the texts, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import map_texts, read_table, text_bytes
from reelmart.operators.components import connected_components
from reelmart.llm.repeats import mixed, sliding, window_hash
from reelmart.session import ensure_checkpoint_dir, work_root

#: Words of an n-gram, and the least share of the union in percent.
SHINGLE_WORDS, PERCENT = 3, 90
#: Coordinates of a point, points in a leaf, and members of a group that are searched together.
GROUPS, LEAF, BLOCK = 64, 32, 4096
#: A text with more n-grams counts as several members, which bounds the memory of a search.
MEMBER_SHINGLES = 512
#: 64-bit words of the bitmap that tells which texts are read again: a broadcast of about 1 MB.
BITMAP_WORDS = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
NO_ID = 2 ** 63 - 1
#: A digest of the n-grams; texts with the same ones are one point.
_SET = ["high", "low"]


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; of all its words where they are fewer."""
    units = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    return np.unique(mixed(window_hash(units, min(words, len(units)), _BASE))) if len(units) else units


def shared_runs(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the runs that a text names. Any other text with ``percent`` of the union in
    common names one of them too, unless both have the same n-grams."""
    arc = -(-percent // (100 - percent))
    if len(hashes) < arc:  # a single n-gram more or less is already too much
        return hashes[:0]
    run = max(1, arc // 2)
    keys = mixed(window_hash(np.concatenate([hashes, hashes[:run - 1]]), run, _BASE))
    window = arc - run + 1
    return np.unique(sliding(np.concatenate([keys, keys[:window - 1]]), window, np.minimum))


def enough(overlap: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap is ``percent`` of the union of sets with ``total`` members together."""
    return (100 + percent) * overlap >= percent * total


def search_tree(points: np.ndarray, queries: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the queries and points that the summed minima of their counts let pass."""
    sizes, asked = points.sum(1), queries.sum(1)
    open_nodes = [(np.arange(len(points)), np.arange(len(queries)))]
    while open_nodes:
        own, left = open_nodes.pop()
        # Nothing below has larger counts than these, or fewer n-grams.
        bound = np.minimum(queries[left], points[own].max(0)).sum(1)
        left = left[enough(bound, asked[left] + sizes[own].min(), percent)]
        if not len(left):
            continue
        if len(own) <= LEAF:
            for point in own:
                overlap = np.minimum(queries[left], points[point]).sum(1)
                found = left[enough(overlap, asked[left] + sizes[point], percent)]
                if len(found):
                    yield found, np.full(len(found), point)
            continue
        spread = np.ptp(points[own], axis=0)
        order = own[np.argsort(points[own, spread.argmax()], kind="stable")]
        open_nodes += [(order[:len(order) // 2], left), (order[len(order) // 2:], left)]


def spanning_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]], label: np.ndarray,
                   related: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Those of ``pairs`` that join what no earlier pair has joined: fewer than there are labels.

    Every element of ``pairs`` holds some members and one other, repeated. Members with one
    ``label`` are joined already; the labels change with every join. ``related(one, others)``
    tells which of the others really belong to the one."""
    for others, same in pairs:
        one = same[0]
        others = others[label[others] != label[one]]
        others = others[related(one, others)] if len(others) else others
        if len(others):
            joined, first = np.unique(label[others], return_index=True)
            yield others[first], np.full(len(first), one)
            label[np.isin(label, joined)] = label[one]


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """The point of a text: how many of its n-grams are in each group."""
    return np.bincount((hashes % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    """Fixed-width binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def index_texts(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``size`` (n-grams), ``high`` and ``low`` (a digest of the n-grams), ``counts``
    and ``keys`` of every text."""
    def work(ids: list, texts: list) -> Iterator[dict]:
        sets = [shingle_hashes(t, words) for t in texts]
        digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        yield {"id": pa.array(ids, pa.int64()), "size": pa.array([len(s) for s in sets], pa.int64()),
               "high": pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
               "low": pa.array([int.from_bytes(d[8:], "big", signed=True) for d in digests], pa.int64()),
               "counts": [group_counts(s).tobytes() for s in sets],
               "keys": pa.array([shared_runs(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))}

    return map_texts(docs, id_col, text_col,
                     "id bigint, size bigint, high bigint, low bigint, counts binary, keys array<bigint>", work)


def bounded_pairs(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose counts allow enough overlap."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_numbers(batch.column(i), np.int32) for i in (2, 3))
            passed = enough(np.minimum(a, b).sum(1), a.sum(1) + b.sum(1), percent)
            yield batch.select([0, 1]).filter(pa.array(passed))

    for side in ("a", "b"):
        pairs = pairs.join(points.select(F.col("node").alias(side), F.col("counts").alias(f"counts_{side}")), side)
    return pairs.select("a", "b", "counts_a", "counts_b").mapInArrow(keep, "a bigint, b bigint")


def marked_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``id`` is one of ``ids``, and a few others that share its bit of a bitmap.

    This spares most texts the shuffle of an exact join. With very many ids all rows pass."""
    word = F.pmod(F.shiftright(F.xxhash64("id"), 6), F.lit(BITMAP_WORDS))
    flag = F.expr("shiftleft(1L, cast(xxhash64(id) & 63 as int))")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(flag).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(bitmap), "word")
            .where(F.col("bits").bitwiseAND(flag) != 0).drop("word", "bits"))


def text_sets(nodes: DataFrame, points: DataFrame, docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``node`` and ``hashes``, all its n-grams, for the distinct ``nodes``. Only their texts are read again."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                node, high, low, text = (batch.column(c)[i].as_py() for c in range(4))
                hashes = shingle_hashes(text, words).tobytes()
                if xxhash.xxh3_128_digest(hashes) == high.to_bytes(8, "big", signed=True) + low.to_bytes(8, "big", signed=True):
                    yield pa.RecordBatch.from_pydict({"node": [node], "hashes": [hashes]})  # else another row of that id

    named = nodes.join(points, "node").select("id", "node", *_SET)
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), text_bytes(text_col).alias("text"))
    return (marked_rows(texts, named).join(named, "id").select("node", *_SET, "text")
            .mapInArrow(rebuild, "node bigint, hashes binary").dropDuplicates(["node"]))


def verified_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` that share enough n-grams, compared one by one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in (2, 3))
                overlap = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                passed.append(bool(enough(overlap, len(a) + len(b), percent)))
            yield batch.select([0, 1]).filter(pa.array(passed, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}")), side)
    return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(compare, "a bigint, b bigint")


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` and the ``root`` of each ``node``; a node without links is its own."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def search_groups(members: DataFrame, values: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links ``a``, ``b`` between the components of each group, just enough to join all that belong together.

    ``members`` has a row (``group``, ``node``, ``root``, ``weight``) for each text of a group, and
    ``values`` the ``size`` and ``value`` of each node: its n-grams where the search is ``exact``. Else
    it is their counts, the links are those that the bound lets pass, and they join texts, not components."""
    groups = members.groupBy("group").agg(F.min("root").alias("first"), F.max("root").alias("last"),
                                          F.ceil(F.sum("weight") / BLOCK).alias("blocks")).where("first <> last")
    band = F.floor(F.log(F.col("size").cast("double")) / -np.log(percent / 100) + 1e-9)
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    columns, keys = ["group", "node", "root", "value"], ["group", "band", "block", "other"]
    # A text is searched for among those of its size and a little less: both are in one band or in neighbouring ones.
    copies = ", ".join(f"named_struct('band', band - {less}, 'asks', {asks})" for less, asks in [(0, False), (0, True), (1, True)])
    rows = (members.join(groups.select("group", "blocks"), "group").join(values, "node")
            .select(*columns, band.alias("band"), own.alias("own"), every.alias("each"))
            .selectExpr(*columns, "own", "each", f"inline(array({copies}))")
            .selectExpr(*columns, "band", "if(asks, each, own) as block", "if(asks, own, each) as other", "asks"))

    def search(part: pa.Table) -> pa.Table:
        asks = part["asks"].to_numpy()
        node, root = part["node"].to_numpy(), part["root"].to_numpy()
        out = [np.zeros((0, 2), np.int64)]
        if asks.any() and not asks.all() and root.min() != root.max():
            if exact:
                sets = [np.frombuffer(v, np.uint64) for v in part["value"].to_pylist()]
                counts = np.stack([group_counts(s) for s in sets])
                known, codes = np.unique(np.concatenate(sets), return_inverse=True)
                codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
                label, sizes, marked = root.copy(), counts.sum(1), np.zeros(len(known), bool)
            else:
                counts, label = _numbers(part["value"].combine_chunks(), np.int32), node.copy()

            def related(one: int, others: np.ndarray) -> np.ndarray:
                if not exact:
                    return root[others] != root[one]
                marked[codes[one]] = True
                overlap = np.array([np.count_nonzero(marked[codes[i]]) for i in others])
                marked[codes[one]] = False
                return enough(overlap, sizes[others] + sizes[one], percent)

            own, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
            passed = ((asked[query], own[point]) for query, point in search_tree(counts[own], counts[asked], percent))
            out += [np.column_stack([node[a], node[b]]) for a, b in spanning_links(passed, label, related)]
        pairs = np.concatenate(out)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    # A little input can mean much work here, so the groups are dealt to all partitions.
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys).groupBy(*keys).applyInArrow(search, "a bigint, b bigint")


def pairs_between_components(lists: DataFrame, roots: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that share a hub and pass the bound: not all of
    them, but enough to connect any two such texts, directly or through others.

    ``lists`` has a row (``hub``, ``node``) for each text that met a hub, with which it has been compared."""
    members = with_roots(lists.select(F.col("hub").alias("group"), "node").distinct(), roots).withColumn("weight", F.lit(1))
    return search_groups(members, points.select("node", "size", F.col("counts").alias("value")), percent, exact=False)


def links_between_components(groups: DataFrame, roots: DataFrame, points: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links ``a``, ``b`` that join all components with linked texts in one of ``groups`` (``group``, ``node``)."""
    weight = F.greatest(F.lit(1.0), F.col("size") / MEMBER_SHINGLES)
    members = with_roots(groups.join(points.select("node", "size"), "node"), roots).select("group", "node", "root", weight.alias("weight"))
    values = sets.select("node", (F.octet_length("hashes") / 8).alias("size"), F.col("hashes").alias("value"))
    return search_groups(members, values, percent, exact=True)


def join_similar(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links reach, for every text.

    Texts link when they share ``percent`` (50 to 99) of all their distinct n-grams of ``words``
    words. Letter case A-Z does not count; fewer words than that are one n-gram. A null text or
    one without words links with nothing. Repeated rows give repeated results, a row without id
    links like any other but gives its component an id only if it must, which is then null, and
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    indexed = (index_texts(docs, words, percent, id_col, text_col).withColumn("id", F.coalesce("id", F.lit(NO_ID)))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    points = indexed.where("size > 0").groupBy(*_SET).agg(
        F.min(F.struct("row", "id")).alias("of"), F.min("id").alias("least"), F.first("size").alias("size"),
        F.first("counts").alias("counts"), F.first("keys").alias("keys")).select(
        F.col("of.row").alias("node"), F.col("of.id").alias("id"), "least", "size", *_SET, "counts", "keys")
    postings = points.select("node", F.explode("keys").alias("key"))
    points = points.drop("keys").checkpoint()
    hubs = postings.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("length")).where("length > 1")
    lists = postings.join(hubs, "key").where("node <> hub").groupBy("hub", "node").agg(F.max("length").alias("length")).checkpoint()
    sets_of = lambda nodes: text_sets(nodes, points, docs, words, id_col, text_col)
    pairs = bounded_pairs(lists.select(F.col("hub").alias("a"), F.col("node").alias("b")), points, percent).checkpoint()
    links = verified_pairs(pairs, sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), percent).checkpoint()
    roots = connected_components(links)
    near = connected_components(pairs_between_components(lists.where("length > 2"), roots, points, percent))
    groups = near.select(F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")).distinct()
    joining = links_between_components(groups, roots, points, sets_of(groups.select("node")), percent)
    rooted = with_roots(points.select("node", "least", *_SET), connected_components(links.unionByName(joining)))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = rooted.join(components, "root").select(*_SET, "component_id")
    return indexed.select("id", "size", *_SET).join(of_set, _SET, "left").select(
        F.nullif("id", F.lit(NO_ID)).alias(id_col), F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "id"), F.lit(NO_ID)).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that share nearly all of their three-word sequences."""
    return join_similar(read_table(spark, tables_dir, "documents"))
