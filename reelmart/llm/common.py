"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text handled at once inside a task, which bounds the memory of numpy work.
BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
                most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        start = total = 0
        for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[list, list], Iterator[dict]], most: int = BATCH_BYTES,
              keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``work(ids, texts)`` to slices of all documents; it yields dicts of columns.

    Columns named in ``keep`` follow unchanged; ``work`` then yields once, a row for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=most):
            for columns in work(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept = {name: batch.column(i) for i, name in enumerate(keep, 2)}
                yield pa.RecordBatch.from_pydict(columns | kept)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text_bytes(text_col).alias("text"), *keep)
    kinds = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return rows.mapInArrow(run, schema + kinds)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem
