"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelmart.llm import manifest

SCHEMA = "doc_id long, lang string, text string, digest string, place int, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, for each leaf, the siblings on its way up."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 2] for i in range(0, len(leaves), 2)]
    root, above = plain_tree([digest(*r) for r in runs])
    return root, [r[:i] + r[i + 1:] + above[n] for n, r in enumerate(runs) for i in range(len(r))]


def text_of(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("height", [2, 8])
def test_roots_proofs_and_tampering_match_a_plain_tree(spark, height):
    rng = random.Random(height)
    langs = [None, "", "de", "é", "en"]
    rows = [(i, rng.choice(langs), rng.choice([None, "", "a\0é", "x" * 3000, str(i)])) for i in range(45)]
    rows += [(99, "solo", "only leaf of its group"), (None, "de", "no id"), (7, "de", "repeated id"), (7, "de", "repeated id")]
    docs = spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA).repartition(3)
    changed = F.when(F.col("doc_id") % 3 == 0, manifest.leaf_digest(F.col("doc_id"), F.lit("changed")))
    found = manifest.build_manifest(docs, manifest.leaf_digest(F.col("doc_id"), F.col("text")), F.col("lang"), changed,
                                    height=height).collect()

    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, digest(text_of(i), text_of(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, over = plain_tree([trees[g][0] for g in order])
    expected = sorted((leaf, trees[g][0], root, "".join(path + over[n]))
                      for n, g in enumerate(order) for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1]))
    proof = lambda r: "".join(s["before"] + s["after"] for s in r.proof)
    assert sorted((r.leaf, r.subroot, r.root, proof(r)) for r in found) == expected
    for r in found:
        folded = r.leaf if r.doc_id is None or r.doc_id % 3 else digest(text_of(r.doc_id), text_of("changed"))
        for s in r.proof:
            folded = digest(s["before"], folded, s["after"])
        assert r.folded_root == folded
        assert (folded == root) == (r.doc_id is None or r.doc_id % 3 > 0)


def test_a_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, None, "", 0, "")], SCHEMA)
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    (row,) = manifest.build_manifest(one, leaf, F.col("lang")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:1-") and not row.proof
    assert manifest.build_manifest(one.limit(0), leaf, F.col("lang")).count() == 0


def test_changed_lengths_are_noticed(spark, sf001):
    rows = manifest.document_manifest(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(
        "doc_id", (F.col("n_chars").isNull() | (F.crc32(F.col("doc_id").cast("string")) % 7 != 0)).alias("whole")).toPandas()
    both = rows.merge(docs, on="doc_id")
    assert len(both) == len(rows) == len(docs) and (both.verified == both.whole).all()
    assert rows.root.nunique() == 1
