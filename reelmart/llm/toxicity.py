"""Toxicity by multiple-instance learning: sentence scores from document labels.

A document is a bag of sentences. Each sentence has a probability of being toxic, a
logistic function of the distinct words it holds and of their beginnings (which carry over to
inflected and compound words). A document is toxic if any sentence is, so its
probability is the noisy-or of its sentences. Only document labels are needed to
train: the noisy-or passes the blame for a toxic label to the sentences that explain
it. The trained sentence scores then locate the offending sentences.

Terms are counted on Spark over the labelled sample; the fit itself sees only the
chosen terms' occurrences in at most ``max_rows`` documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import map_texts, read_table, text_slices
from reelmart.llm.samples import held_out, labelled_sample

#: Labelled documents that a model is fitted on at most, and terms it weighs at most.
MAX_ROWS, MAX_TERMS = 16_000, 1_000
#: A term must occur in so many sampled documents and tell the labels apart this well (in nats).
MIN_DOCUMENTS, MIN_GAIN = 4, 6.0
THRESHOLD = 0.5
#: Words whose weight a task remembers.
_REMEMBERED = 100_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (3, 4, 5, 6)


def word_terms(word: str) -> list[str]:
    """The terms a lower-case word stands for: itself and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) >= n)]


def terms_of(words: set[str]) -> set[str]:
    """All terms that some lower-case words stand for."""
    return words.union(*[{f"{b}*" for b in {w[:n] for w in words if len(w) >= n}} for n in _STEMS])


def beginnings(terms: Iterable[str]) -> set[str]:
    """The first letters of some terms. A word that begins otherwise stands for none of them."""
    return {t[:_STEMS[0]] for t in terms}


@dataclass
class SentenceModel:
    """Weights of terms and the bias of a sentence."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self._words: dict[str, float] = {}
        self._beginnings = beginnings(self.weights)

    def _word(self, word: str) -> float:
        if len(self._words) >= _REMEMBERED:
            self._words.clear()
        weight = self._words[word] = sum(self.weights.get(t, 0.0) for t in word_terms(word))
        return weight

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and log-odds of every sentence that holds a word."""
        known, begun, out = self._words, self._beginnings, []
        for found in _SENTENCE.finditer(text):
            if words := set(_WORD.findall(found[0].lower())):
                total = self.bias
                for word in words:
                    if word[:_STEMS[0]] in begun:
                        weight = known.get(word)
                        total += self._word(word) if weight is None else weight
                out.append((found.start(), found.end(), total))
        return out


def noisy_or(log_odds: np.ndarray) -> float:
    """Probability that at least one sentence is toxic; 0 without sentences."""
    return float(-np.expm1(-np.logaddexp(0.0, log_odds).sum()))


def choose_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """The terms that tell toxic from other documents best, by a signed likelihood ratio
    of the numbers of documents that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[label].update(terms_of(set(_WORD.findall(text.lower()))))
        for label, counts in enumerate(held):
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(list(counts), pa.string()), "label": pa.array([label] * len(counts), pa.int32()),
                "n": pa.array(list(counts.values()), pa.int64())})

    rows = sample.select("text", "label")
    counts = rows.mapInArrow(count, "term string, label int, n bigint").groupBy("term").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("label"))).alias("clean"))
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return []
    share = sizes[1] / (sizes[0] + sizes[1])
    n = F.col("toxic") + F.col("clean")
    gain = (F.col("toxic") * F.log((F.col("toxic") + 0.01) / (n * share))
            + F.col("clean") * F.log((F.col("clean") + 0.01) / (n * (1 - share))))
    chosen = (counts.where(n >= MIN_DOCUMENTS).where(F.col("toxic") > n * share).where(gain > MIN_GAIN)
              .orderBy(gain.desc(), "term").limit(max_terms))
    return [r["term"] for r in chosen.select("term").collect()]


def fit_noisy_or(bags: list[list[list[int]]], plain: np.ndarray, labels: np.ndarray, n_terms: int,
                 steps: int = 400, rate: float = 0.1, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Term weights and bias that maximise the likelihood of document labels.

    ``bags`` holds, for each document, the term numbers of each sentence that has any, and
    ``plain`` the number of its other sentences. Full-batch Adam; weights start at zero
    and the bias far below, so that long clean documents are not toxic by their length.
    """
    doc_of = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    sentences = [s for b in bags for s in b]
    term = np.fromiter((t for s in sentences for t in s), np.int64)
    at = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    params = np.zeros(n_terms + 1)
    params[-1] = -6.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        odds = params[-1] + np.bincount(at, params[term], len(sentences))
        p, usual = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-params[-1]))
        # -log of the probability that no sentence is toxic
        clean = np.bincount(doc_of, np.logaddexp(0, odds), len(bags)) + plain * np.logaddexp(0, params[-1])
        toxic = np.maximum(-np.expm1(-clean), 1e-12)
        blame = np.where(labels == 1, np.exp(-clean) / toxic, -1.0)
        slope = blame[doc_of] * p
        grad = np.append(np.bincount(term, slope[at], n_terms), slope.sum() + usual * (blame * plain).sum())
        grad /= max(len(bags), 1)
        grad[:-1] -= penalty * params[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        params += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return params[:-1], float(params[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = MAX_ROWS, max_terms: int = MAX_TERMS) -> SentenceModel:
    """Fit the sentence model on at most ``max_rows`` labelled documents outside the
    held-out fold. Without both kinds of label every sentence gets the same low score."""
    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    terms = choose_terms(sample, max_terms)
    if not terms:
        return SentenceModel({}, -12.0)
    number, begun = {t: i for i, t in enumerate(terms)}, beginnings(terms)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, plain = [], []
            for text in batch.column(0).to_pylist():
                words = [set(w) for w in map(_WORD.findall, _SENTENCE.findall(text.lower())) if w]
                found = [[number[t] for w in s if w[:_STEMS[0]] in begun for t in word_terms(w) if t in number] for s in words]
                out.append([s for s in found if s])
                plain.append(len(found) - len(out[-1]))
            yield pa.RecordBatch.from_pydict({
                "bag": pa.array(out, pa.list_(pa.list_(pa.int32()))), "plain": pa.array(plain, pa.int32()),
                "label": batch.column(1).cast(pa.int32())})

    rows = sample.select("text", "label").mapInArrow(bags, "bag array<array<int>>, plain int, label int").toArrow()
    weights, bias = fit_noisy_or(rows["bag"].to_pylist(), rows["plain"].to_numpy(), rows["label"].to_numpy(), len(terms))
    return SentenceModel({t: float(w) for t, w in zip(terms, weights) if abs(w) > 1e-3}, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score``, ``predicted`` and ``offending`` (character span
    and score of each sentence that is toxic by itself) for every document.

    Texts that are null, empty or without words score 0. Repeated rows give repeated
    results; a row without id counts as not held out; an empty table gives no rows.
    """
    weights, bias = model.weights, model.bias
    edge = float(np.log(THRESHOLD / (1 - THRESHOLD)))

    def work(ids: list, texts: list) -> Iterator[dict]:
        scores, spans, loaded = [], [], _loaded(weights, bias)
        for text in texts:
            found = loaded.sentences(text.decode("utf-8", "replace"))
            scores.append(noisy_or(np.array([s[2] for s in found])))
            spans.append([{"start": a, "end": b, "score": float(1 / (1 + np.exp(-z)))} for a, b, z in found if z >= edge])
        yield {"id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64()), "offending": pa.array(
            spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))}

    scored = map_texts(docs, id_col, text_col,
                       "id bigint, score double, offending array<struct<start: int, end: int, score: double>>", work)
    return scored.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")


#: The model of this worker process, kept between slices for its remembered words.
_LOADED: SentenceModel | None = None


def _loaded(weights: dict[str, float], bias: float) -> SentenceModel:
    """This worker's model with these weights."""
    global _LOADED
    if _LOADED is None or _LOADED.weights != weights or _LOADED.bias != bias:
        _LOADED = SentenceModel(weights, bias)
    return _LOADED


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those whose toxicity score reaches the threshold, all columns as they were.

    Each row is judged by its own text and nothing else, so rows without id or with a repeated
    one stay or go by themselves. Null and empty texts stay."""
    model = train_toxicity(docs, labels, id_col, text_col)
    weights, bias, at = model.weights, model.bias, docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _loaded(weights, bias)
        for batch in text_slices(batches, at):
            scores = [noisy_or(np.array([s[2] for s in loaded.sentences(t or "")])) for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array([s < THRESHOLD for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and which of its sentences are."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_toxicity(docs, train_toxicity(docs, labels))
