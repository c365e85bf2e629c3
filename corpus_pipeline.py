"""From raw documents to mixed, tokenised training text.

Toxic documents go first, then exact copies, then near copies; what is left is mixed so
that sources take equal shares, and encoded. Every stage takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last keep the columns of ``documents``. Mixing adds
``mix_slot`` and ``mix_place``, and sorting the result by them gives the mixed order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.bpe import default_tokenizer, encode_documents
from reelmart.llm.common import read_table
from reelmart.llm.exact_dedup import drop_exact_copies
from reelmart.llm.mixing import mix_sources
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.toxicity import drop_toxic
from reelmart.session import work_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose sentences do not look toxic, judged by the labels given."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in an order that gives every source the same share of the text."""
    return mix_sources(docs, keep_order=True)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to,
    and the document's place in the mix."""
    return encode_documents(docs, default_tokenizer(), keep=["mix_slot", "mix_place"])


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result.

    Each stage's result is written to a new folder under the shared work folder and read
    from there by the next one, so a lost executor never costs more than one stage. The
    folders stay, for inspection.
    """
    docs, run_id = read_table(spark, tables_dir, "documents"), uuid.uuid4().hex
    for number, (name, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{run_id}", f"{number}-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
