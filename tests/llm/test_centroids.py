"""Clustering by filtered centroids against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reelmart.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, x int"


def plain_clusters(rows, clusters, rounds, size, scale):
    kept = [(i, [int(np.floor(scale * c)) for c in x]) for i, x in rows
            if x is not None and len(x) == size and all(c is not None and np.isfinite(c) for c in x)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'-' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [x for _, x in order[:clusters]]
    for turn in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(x, c)) for c in middle] for _, x in kept]
        cluster = [d.index(min(d)) for d in far]
        if turn < rounds:
            for c in range(len(middle)):
                own = [x for (_, x), of in zip(kept, cluster) if of == c]
                middle[c] = [sum(v) // len(own) for v in zip(*own)] if own else middle[c]
    return sorted(((i is not None, i or 0), c, min(d)) for (i, _), c, d in zip(kept, cluster, far)), middle


@pytest.mark.parametrize("size, spread", [(6, 1.0), (2, 0.01), (20, 0.1)])
def test_clusters_match_brute_force(spark, size, spread):
    rng = random.Random(size)
    hearts = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(7)]
    rows = [(i, [h + rng.gauss(0, spread) for h in rng.choice(hearts)]) for i in range(300)]
    rows += rows[:5] + [(None, [0.5] * size), (900, None), (901, [0.1] * (size - 1)), (902, []), (903, [None] * size),
                        (904, [float("nan")] * size), (905, [float("inf")] * size), (906, [0.0] * size), (907, [1e5] * size)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found, middle = centroids.cluster_vectors(table, 9, 3, size, 64)
    expected, plain_middle = plain_clusters(rows, 9, 3, size, 64)
    assert sorted(((r.vec_id is not None, r.vec_id or 0), r.cluster, r.distance) for r in found.collect()) == expected
    assert middle.tolist() == plain_middle


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(5)], SCHEMA)
    found, middle = centroids.cluster_vectors(same, 3, 2, 2)
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and len(middle) == 3
    found, middle = centroids.cluster_vectors(same.limit(0), 3, 2, 2)
    assert found.count() == 0 and len(middle) == 0


def test_bounds_leave_out_centroids():
    rng = np.random.default_rng(3)
    hearts = rng.integers(-200, 200, (16, 64))
    x = hearts[rng.integers(0, 16, 4000)] + rng.integers(-9, 10, (4000, 64))
    simplex = centroids.Simplex(x[:64])
    *_, compared = centroids.nearest(x, simplex.apexes(x), hearts, simplex)
    assert compared < 0.2 * len(x) * len(hearts)


def test_inertia_adds_up(spark, sf001):
    rows = centroids.embedding_clusters(spark, sf001).toPandas()
    assert (rows.inertia == rows.distance.sum()).all()
    assert (rows.cluster_inertia == rows.groupby("cluster").distance.transform("sum")).all()
