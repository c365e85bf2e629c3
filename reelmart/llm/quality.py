"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics describe the shape of a text (length, case, punctuation, repetition,
layout), never its subject. Trees are grown level by level on binned statistics and
stored flat: a complete binary tree is a row of features, thresholds and leaf values,
so a task walks all trees for a whole slice of documents at once in numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import map_texts, read_table
from reelmart.llm.samples import held_out, labelled_sample

#: Labelled documents that the trees are grown on at most.
MAX_ROWS = 20_000
THRESHOLD = 0.3
BINS, DEPTH, TREES, RATE, SMOOTH = 32, 4, 80, 0.15, 5.0

_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_SIGNS = [b".", b",", b"!", b"?", b"|", b"#", b"$", b"%", b"&", b"*", b"@", b"/", b"<", b"{", b"-", b":", b"\n"]
_DIGITS = bytes(range(48, 58))
STATISTICS = 17 + len(_SIGNS)


def text_statistics(raw: bytes) -> list[float]:
    """The statistics of one UTF-8 text; all zero if it is empty."""
    text = raw.decode("utf-8", "replace")
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    n, n_words = len(text), len(words)
    counts = Counter(words)
    most = counts.most_common(1)[0][1]
    lines = [x for x in text.split("\n") if x]
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    upper = _UPPER.findall(text)
    letters = sum(map(len, _LETTERS.findall(text)))
    lengths = np.fromiter(map(len, words), np.int32, n_words)
    sentences = 1 + sum(raw.count(s) for s in (b". ", b".\n", b"! ", b"? "))
    longest_upper = max(map(len, upper), default=0)
    return [
        np.log1p(n), np.log1p(n_words), lengths.mean(), lengths.std(), float(lengths.max()),
        len(counts) / n_words, most / n_words, repeats / n_words, pairs / n_words,
        sum(map(len, upper)) / n, float(longest_upper), letters / n, len(raw) / n,
        (len(raw) - len(raw.translate(None, _DIGITS))) / n, len(set(lines)) / max(len(lines), 1),
        n_words / max(len(lines), 1), n_words / sentences, *(raw.count(s) / n_words for s in _SIGNS)]


@dataclass
class Trees:
    """Complete binary trees of one depth: inner nodes hold a feature and a threshold
    (left if not above), leaves a value. Node ``i`` has children ``2i+1`` and ``2i+2``."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        node = np.zeros((len(x), trees), np.int64)
        while trees and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.start + self.leaf[tree, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS,
               rate: float = RATE, smooth: float = SMOOTH) -> Trees:
    """Boost trees on the logistic loss. Each level takes, for every node, the split with
    the largest gain among all bin edges of all features."""
    n, width = x.shape if len(x) else (0, STATISTICS)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = (y.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    out = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not n or y.min() == y.max():
        return out
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], 1)
    cell = binned + np.arange(width) * bins
    score = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                    for v in (slope, bend)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth)
            best = gain[:, :, :-1].reshape(count, -1).argmax(1)
            feature, edge = np.divmod(best, bins - 1)
            useful = gain[np.arange(count), feature, edge] > 1e-9
            out.feature[t, first:first + count] = feature
            out.threshold[t, first:first + count] = np.where(useful, edges[edge, feature], np.inf)
            own = node - first
            right = (binned[np.arange(n), feature[own]] > edge[own]) & useful[own]
            node = 2 * node + 1 + right
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + smooth)
        score += out.leaf[t][leaf]
    return out


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_ROWS) -> Trees:
    """Grow trees on at most ``max_rows`` labelled documents outside the held-out fold;
    only their statistics reach the driver."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.encode()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.list_(pa.float64())), "y": batch.column(1)})

    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col).select("text", "label")
    rows = sample.mapInArrow(measure, "x array<double>, y int").toArrow()
    x = np.array(rows["x"].to_pylist()).reshape(-1, STATISTICS)
    return grow_trees(x, np.array(rows["y"].to_pylist(), float))


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` for every document.

    Null and empty texts get the score of a text with all statistics zero. Repeated rows
    give repeated results; a row without id counts as not held out; an empty table gives no rows.
    """
    def work(ids: list, texts: list) -> Iterator[dict]:
        x = np.array([text_statistics(t) for t in texts])
        yield {"id": pa.array(ids, pa.int64()), "score": pa.array(trees.predict(x))}

    scored = map_texts(docs, id_col, text_col, "id bigint, score double", work)
    return scored.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is worth training on."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, train_quality(docs, labels))
