"""Bounded samples of labelled documents, to fit small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One document in this many is held out of all training, chosen by the CRC-32 of its id.
FOLDS = 5


def held_out(id_col: str):
    """True for documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents outside
    the held-out fold, those with the lowest hash of their id.

    Ids are chosen before any text is read, so the broadcast side is bounded by
    ``max_rows``. Labels other than 0 and 1 are ignored; an id labelled both ways counts as 1.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
              .groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
