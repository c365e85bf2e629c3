"""k-means over whole-number vectors, with centroids filtered by n-simplex projection.

A few vectors serve as pivots. A vector's distances to them are measured once and turned
into the coordinates of an apex: the point at those distances from the corners of the
simplex that the pivots span. The last coordinate is the apex' height above the simplex.
With both heights on the same side, the distance between two apexes never exceeds that of
their vectors; on opposite sides it never falls below. In every round, centroids whose
lower bound exceeds the least upper bound of all are out, and only the others are compared
with the vector itself, in exact whole numbers.

Vectors stay where they are: a round sends the component sums of each batch and cluster,
and the calling process sees one vector for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import read_table
from reelmart.session import ensure_checkpoint_dir, work_root

CLUSTERS, ROUNDS, SIZE, SCALE, SEED = 16, 3, 64, 64, 1
#: Pivots at most, and the vectors they are chosen from.
PIVOTS, PIVOT_SAMPLE = 12, 64
#: Scaled components must stay below this, so that squared distances fit 63 bits.
LARGEST = 2 ** 27
#: Relative error allowed for in the bounds, far above that of their arithmetic.
SLACK = 1e-7


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``."""
    return np.stack([((a - one) ** 2).sum(1) for one in b], axis=1)


class Simplex:
    """Pivots and the corners of the simplex that has their distances."""

    def __init__(self, sample: np.ndarray, most: int = PIVOTS) -> None:
        """Take up to ``most`` pivots from ``sample``, each as far as can be from the span of those before."""
        rest = (sample - sample[0]).astype(np.float64)
        first, chosen, basis = float((rest ** 2).sum(1).max()), [0], []
        while len(chosen) < most:
            height = (rest ** 2).sum(1)
            far = int(height.argmax())
            if height[far] <= 1e-3 * first:
                break
            chosen.append(far)
            basis.append(rest[far] / np.sqrt(height[far]))
            rest = rest - np.outer(rest @ basis[-1], basis[-1])
        self.pivots = sample[chosen].astype(np.float64)
        self.corners = (self.pivots[1:] - self.pivots[0]) @ np.array(basis).reshape(-1, sample.shape[1]).T

    def apexes(self, x: np.ndarray) -> np.ndarray:
        """Apex coordinates of the rows of ``x``, from their distances to the pivots alone."""
        far = squared(x.astype(np.float64), self.pivots)
        sides = (far[:, :1] + (self.corners ** 2).sum(1) - far[:, 1:]) / 2
        flat = np.linalg.solve(self.corners, sides.T).T if len(self.corners) else sides
        height = np.sqrt(np.maximum(far[:, 0] - (flat ** 2).sum(1), 0))
        return np.column_stack([flat, height])


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of every row, the smaller number on a tie; its squared distance;
    and how many exact distances that took."""
    corners = simplex.apexes(centroids)
    flat = squared(apexes[:, :-1], corners[:, :-1])
    low = flat + (apexes[:, -1:] - corners[:, -1]) ** 2
    high = flat + (apexes[:, -1:] + corners[:, -1]) ** 2
    slack = SLACK * ((apexes ** 2).sum(1).max(initial=0) + (corners ** 2).sum(1).max(initial=0) + 1)
    possible = low <= high.min(1, keepdims=True) + slack
    best, cluster = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance = ((x[rows] - centroid) ** 2).sum(1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best, int(possible.sum())


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id`` and whole-number components ``x`` of every vector of ``size`` usable components."""
    scaled = lambda c: c.cast("double") * scale
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(scaled(c)) < LARGEST))
    return vectors.where((F.size(vector_col) == size) & usable).select(
        F.col(id_col).cast("bigint").alias("id"), F.transform(vector_col, lambda c: F.floor(scaled(c)).cast("int")).alias("x"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE,
                    scale: int = SCALE, seed: int = SEED, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id_col``, ``cluster`` and ``distance`` (squared) of every vector, and the centroids.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the
    vectors with the smallest SHA-256 of ``seed:id``; fewer vectors make fewer clusters. A
    new centroid is the mean of its vectors, rounded down; one without vectors stays.

    Vectors that are null, of another size, or hold a null, non-finite or oversized component
    (see ``LARGEST``) take no part. Repeated rows count as often as they occur, a row without id
    is hashed as ``-``, and an empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    whole = whole_vectors(vectors, id_col, vector_col, size, scale)
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit("-"))), 256)
    sample = [r["x"] for r in whole.orderBy(order, "x").select("x").limit(max(clusters, PIVOT_SAMPLE)).collect()]
    if not sample:
        return whole.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, size), np.int64)
    sample = np.array(sample, np.int64)
    centroids, simplex = sample[:clusters], Simplex(sample)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), batch.num_rows))
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "x": batch.column(1), "apex": pa.array(list(apexes), pa.list_(pa.float64()))})

    cached = whole.mapInArrow(project, "id bigint, x array<int>, apex array<double>").checkpoint()

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch.column(1), batch.num_rows).astype(np.int64)
        return x, *nearest(x, _matrix(batch.column(2), batch.num_rows), centroids, simplex)[:2]

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, rows = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, centroids)
                np.add.at(total, cluster, x)
                rows += np.bincount(cluster, minlength=len(centroids))
            at = np.flatnonzero(rows)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(at.astype(np.int32), size), "component": np.tile(np.arange(size, dtype=np.int32), len(at)),
                "total": total[at].ravel(), "rows": np.repeat(rows[at], size)})

        means = (cached.mapInArrow(sums, "cluster int, component int, total bigint, rows bigint").groupBy("cluster", "component")
                 .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")))
        centroids = centroids.copy()
        for cluster, component, total, rows in means.collect():  # one row for each component of a centroid
            centroids[cluster, component] = total // rows

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_pydict({id_col: batch.column(0), "cluster": cluster, "distance": distance})

    return cached.mapInArrow(last, f"`{id_col}` bigint, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, and how closely it and all others fit their centroids."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = found.checkpoint()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    of_cluster = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest())
         for c, x in enumerate(centroids)], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
