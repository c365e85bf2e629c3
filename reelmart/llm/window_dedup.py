"""Removing passages of words that occur more than once in a corpus.

A prefilter keeps the exact grouping small. Windows are represented by their anchors (see
``repeats``), and a window occurs no more often than its anchor. The first pass counts the
anchors of every partition in a count-min sketch and merges the sketches, which never
underestimate. The second pass sends on and groups exactly only windows whose anchor is
estimated to be repeated, so none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import read_table
from reelmart.llm.count_min import CELL_BITS, maybe_repeated
from reelmart.llm.repeats import Windows, anchor_hashes, covered, with_repeats
from reelmart.llm.suffix_dedup import samples_repeated

WINDOW_WORDS, ANCHOR_WORDS = 35, 12


def word_hashes(text: bytes) -> np.ndarray:
    """XXH3 of every word; words are separated by ASCII white space."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in text.split()], np.uint64)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                          text_col: str = "text", cell_bits: int = CELL_BITS) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` of every document.

    A word goes if a window of ``window`` words that covers it also starts anywhere else,
    in the same document or another. Kept words are joined by one space. Null and empty
    texts have no words; shorter texts than a window lose none; rows that repeat a text
    lose all windows; an empty table gives no rows. ``cell_bits`` sets the size of the sketch
    and changes only how much work is left for the exact pass.
    """
    gram = min(ANCHOR_WORDS, window)
    rule = Windows(word_hashes, False, window, gram, False, 2 << 20)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"id": batch.column(0), "n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()
                gone = covered(repeats, len(words), window)
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if repeats else words)
                for name, value in (("n_words", len(words)), ("n_removed", int(gone.sum())),
                                    ("kept_sha256", hashlib.sha256(kept).hexdigest()), ("kept_text", kept.decode("utf-8", "replace"))):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out)

    found = with_repeats(docs, rule, samples_repeated, id_col, text_col,
                         lambda texts: maybe_repeated(texts, anchor_hashes(rule), cell_bits))
    cleaned = found.mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
    return cleaned.withColumn("id", F.nullif("id", F.lit(2 ** 63 - 1))).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left once passages that occur elsewhere are gone."""
    cleaned = remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return cleaned.drop("kept_text")
