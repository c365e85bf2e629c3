"""Removing text that an earlier document already holds, byte by byte.

Only strings of 50 bytes that occur again matter here, so no suffix array is built. A
sparse set of sample positions comes first, chosen by content (see ``repeats``) so that any
two equal 50-byte strings hold a sample at the same offset. Samples whose bytes occur once
rule out every string that relies on them. The other strings are dealt into slices by
their sample and compared there by a fingerprint of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import read_table
from reelmart.llm.repeats import Windows, covered, mixed, with_repeats

MATCH_BYTES, SAMPLE_BYTES = 50, 20

_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_values(text: bytes) -> np.ndarray:
    """A scrambled 64-bit value for every byte."""
    return _VALUES[np.frombuffer(text, np.uint8)]


def samples_repeated(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which sample hashes occur more than once."""
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return (count > 1)[group] | (weights > 1)


def remove_earlier_text(docs: DataFrame, match: int = MATCH_BYTES, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (bytes).

    A byte goes if a string of ``match`` bytes that covers it also starts in a document
    with a smaller id. Null and empty texts have no bytes; shorter texts lose none; rows
    that repeat an id do not count as earlier than each other; a row without id comes
    after all others; an empty table gives no rows.
    """
    rule = Windows(byte_values, True, match, min(SAMPLE_BYTES, match), True, 1 << 20)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"id": batch.column(0), "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = covered(repeats, len(text) if repeats else 0, match)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if repeats else text
                spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                for name, value in (("n_bytes", len(text)), ("n_removed", int(gone.sum())), ("n_spans", spans),
                                    ("kept_sha256", hashlib.sha256(kept).hexdigest()), ("kept", kept)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out)

    found = with_repeats(docs, rule, samples_repeated, id_col, text_col)
    cleaned = found.mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return cleaned.withColumn("id", F.nullif("id", F.lit(2 ** 63 - 1))).withColumnRenamed("id", id_col)


def documents_without_earlier_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document an earlier one already holds."""
    cleaned = remove_earlier_text(read_table(spark, tables_dir, "documents"))
    return cleaned.drop("kept")
