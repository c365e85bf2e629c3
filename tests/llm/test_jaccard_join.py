"""The n-gram join against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelmart.llm import jaccard_join

SCHEMA = "doc_id long, text string, node string, key int, size int"


def shingles(text: str | None, words: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def plain_components(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    root = list(range(len(rows)))

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least.setdefault(find(i), []).append(doc)
    smallest = lambda ids: min((i for i in ids if i is not None), default=None)
    return sorted(((doc is not None, doc or 0), len(sets[i]), smallest(least[find(i)])) for i, (doc, _) in enumerate(rows))


def made_up_texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Random words, and chains of copies with a few more words changed each time, made up for the test."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ka lo mi né to pu sa ri vo du fe gi".split()) + rng.choice("nrst")
    texts = []
    for length in (9, 11, 12, 20, 21, 40, 80, 200, 400):
        base = [word() for _ in range(length)]
        texts.append(" ".join(base))
        for _ in range(9):
            for _ in range(rng.choice([0, 1, 1, max(1, length // 80)])):
                base[rng.randrange(len(base))] = word()
            if rng.random() < 0.4:
                base = base[1:] + [word()]
            texts.append(" ".join(base).replace("ka", rng.choice(["ka", "KA"])))
    passage = " ".join(word() for _ in range(60))
    texts += [f"{passage} {' '.join(word() for _ in range(12))}" for _ in range(12)]
    texts += ["", "", None, " \n", "one", "ONE", "one two", "na " * 5000, "na " * 70]
    rng.shuffle(texts)
    return [*enumerate(texts, 5), (None, texts[0]), (None, "only row with this text and no id"), (5, texts[0]), (5, "another text under a known id")]


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1024), (3, 90, 2), (2, 80, 3)])
def test_components_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = made_up_texts(percent + block)
    docs = spark.createDataFrame([(*r, "clash", 1, 1) for r in rows], SCHEMA)
    found = jaccard_join.join_similar(docs, words, percent).collect()
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.n_shingles, r.component_id) for r in found) == plain_components(rows, words, percent)


def test_edits_of_one_text_are_not_paired_up(spark, monkeypatch):
    """Each of these texts, made up for the test, is nearly close enough to every other."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for doc in range(90):
        text = list(base)
        for place in rng.sample(range(300), 3 + doc % 2):
            text[place] = f"new{rng.random()}"
        rows.append((doc, " ".join(text)))
    search, named = jaccard_join.pairs_between_components, []

    def counted(lists, *args):
        pairs = search(lists, *args).checkpoint()
        named.extend([pairs.count(), lists.select("hub", "node").distinct().count()])
        return pairs

    monkeypatch.setattr(jaccard_join, "pairs_between_components", counted)
    found = jaccard_join.join_similar(spark.createDataFrame([(*r, "clash", 1, 1) for r in rows], SCHEMA)).collect()
    assert sorted(((True, r.doc_id), r.n_shingles, r.component_id) for r in found) == plain_components(rows, 3, 90)
    assert len({r.component_id for r in found}) > 20
    assert 0 < named[0] < named[1] < 10 * len(rows), named  # each hub's texts are joined by fewer pairs than texts


def test_no_rows(spark):
    assert jaccard_join.join_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_name_a_common_run():
    rng = np.random.default_rng(1)
    for percent in (50, 80, 90, 95):
        for size in (20, 50, 300):
            for _ in range(200):
                a = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
                changed = size * (100 - percent) // 100  # gone from the union, on one side or the other
                cut = rng.permutation(len(a))[:changed]
                b, c = np.delete(a, cut[::2]), np.delete(a, cut[1::2])
                if changed:
                    assert np.intersect1d(jaccard_join.shared_runs(b, percent), jaccard_join.shared_runs(c, percent)).size


def test_tree_finds_what_the_bound_lets_pass():
    rng = np.random.default_rng(2)
    points = rng.poisson(5, (12, 64))[rng.integers(0, 12, 500)] + (rng.random((500, 64)) < 0.03)
    found = {(int(q), int(p)) for qs, ps in jaccard_join.search_tree(points, points[:90], 90) for q, p in zip(qs, ps)}
    overlap = np.minimum(points[:90, None], points[None]).sum(2)
    passed = 190 * overlap >= 90 * (points[:90].sum(1)[:, None] + points.sum(1))
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(passed)))) and len(found) < 90 * 250
