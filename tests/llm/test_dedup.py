"""Exact, SimHash, word-window and byte-suffix dedup against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from reelmart.llm import count_min, exact_dedup, simhash, suffix_dedup, window_dedup
from reelmart.llm.repeats import mixed
from reelmart.operators.components import connected_components

SCHEMA = "doc_id long, text string, kept string, fp long"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random syllables with copies, edited copies and shared passages, made up for the test."""
    rng = random.Random(5)
    words = [a + b for a in "kstpm" for b in ("a", "é", "or", "in", "ul")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, texts = text(60), [text(rng.randint(0, 160)) for _ in range(30)]
    texts += texts[:4] + [t.replace("ka", "KA", 1) for t in texts[:5]]
    texts += [f"{text(20)} {shared}\n{text(20)}" for _ in range(6)] + [f"{shared} {shared}", "na " * 400, "  \n\t ", "", ""]
    return [*enumerate(texts), (900, None), (901, "a\0b" * 30), (902, "a\0b" * 30), (None, texts[1])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in made_up_texts()], SCHEMA)


def test_exact_copies_keep_the_largest_id(docs):
    groups = defaultdict(list)
    for i, t in made_up_texts():
        groups[t or ""].append(i)
    found = exact_dedup.find_exact_copies(docs).collect()
    assert len(found) == len(made_up_texts())
    for row in found:
        group = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256)
        best = max(i for i in group if i is not None)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(group), row.doc_id == best)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (None, "z"), (None, "z")], "doc_id long, text string")
    assert sorted(r.text for r in exact_dedup.drop_exact_copies(rows).collect()) == ["x", "y", "z"]
    assert exact_dedup.find_exact_copies(rows).where("kept").count() == 3


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for _, text in made_up_texts():
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text or "")


@pytest.mark.parametrize("list_max", [64, 1])
def test_near_links_connect_what_lies_within_two_bits(spark, monkeypatch, list_max):
    monkeypatch.setattr(simhash, "LIST_MAX", list_max)
    rng = random.Random(list_max)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = {b for x in base for b in [x, *(x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(8))]}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2:
                root[max(find(a), find(b))] = min(find(a), find(b))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 2 for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_near_duplicates_keep_every_row_and_drop_all_but_one(docs):
    found = {r.doc_id: r for r in simhash.find_near_duplicates(docs).collect()}
    assert len(found) == len(made_up_texts())
    assert found[30].component_id == 0 and found[900].fingerprint == "0" * 16
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.component_id for r in found.values()} == {r.doc_id for r in left.collect() if r.doc_id is not None}


def test_near_duplicates_go_by_row_and_not_by_id(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("a")), (None, text("a")), (None, text("c")), (None, text("d")), (3, text("d"))]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in left) == [(0, text("c")), (1, text("a")), (1, text("b")), (3, text("d"))]


@pytest.mark.parametrize("cell_bits", [25, 5])
def test_repeated_word_windows_match_brute_force(docs, cell_bits):
    count, split = Counter(), {i: (t or "").encode().split() for i, t in made_up_texts()}
    windows = lambda w: [tuple(w[k:k + 35]) for k in range(len(w) - 34)]
    for words in split.values():
        count.update(windows(words))
    for row in window_dedup.remove_repeated_words(docs, cell_bits=cell_bits).collect():
        words, gone = split[row.doc_id], set()
        for k, window in enumerate(windows(words)):
            if count[window] > 1:
                gone.update(range(k, k + 35))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept.decode())


@pytest.mark.parametrize("bits, most_wrong", [(20, 5), (6, 20000)])
def test_merged_sketches_never_miss_a_repeat(spark, bits, most_wrong):
    # A value is seen in up to three of forty partitions.
    hashes = mixed(np.random.default_rng(1).integers(0, 20000, 20000).astype(np.uint64))
    rows = spark.createDataFrame(pd.DataFrame({"h": hashes.view(np.int64)})).repartition(40)
    test = count_min.maybe_repeated(rows, lambda batches: (b.column(0).to_numpy().view(np.uint64) for b in batches), bits)
    values, count = np.unique(hashes, return_counts=True)
    estimated = test(values)
    assert estimated[count > 1].all() and estimated[count == 1].sum() <= most_wrong


def test_earlier_text_matches_brute_force(docs):
    last = 2 ** 63 - 1
    raw = {last if i is None else i: (t or "").encode() for i, t in made_up_texts()}
    first = {}
    for i in sorted(raw):
        for k in range(len(raw[i]) - 49):
            first.setdefault(raw[i][k:k + 50], i)
    for row in suffix_dedup.remove_earlier_text(docs).collect():
        own = last if row.doc_id is None else row.doc_id
        text, gone = raw[own], set()
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < own:
                gone.update(range(k, k + 50))
        assert (row.n_removed, row.n_spans) == (len(gone), len([k for k in gone if k - 1 not in gone]))
        assert bytes(row.kept) == bytes(b for k, b in enumerate(text) if k not in gone)


@pytest.mark.parametrize("operator", [
    exact_dedup.find_exact_copies, exact_dedup.drop_exact_copies, simhash.find_near_duplicates,
    simhash.drop_near_duplicates, window_dedup.remove_repeated_words, suffix_dedup.remove_earlier_text])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
