"""Exact deduplication by a tree of merges over runs of text digests.

Every input partition forms one run of digests. In each round, groups of
``FAN_IN`` neighbouring runs are merged into one: rows meet by run and digest, are
sorted by them, and equal digests collapse into one entry that holds the row to
keep and the number of copies. A text that a third of all rows share therefore
enters a round with at most ``FAN_IN`` entries per merged run and never gathers in
one task. Runs are ordered by a 64-bit digest; every merge verifies equality by the
text's SHA-256 and byte length as well, so equal 64-bit digests alone never join.

All steps are DataFrame operations. Digests are written once to the shared
checkpoint folder, so a lost executor costs a reread of digests, not of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.common import free_name, read_table
from reelmart.session import ensure_checkpoint_dir, work_root

#: Runs merged into one in a round, and rounds: together they cover 16**3 runs;
#: further partitions share a run, which changes no result.
FAN_IN, ROUNDS = 16, 3

_DIGEST = ["digest", "text_sha256", "n_bytes"]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its run, its id, a row number and its text's digests."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.pmod(F.spark_partition_id(), F.lit(FAN_IN ** ROUNDS)).alias("run"),
        F.struct(F.col(id_col).cast("bigint").alias("id"),
                 F.monotonically_increasing_id().alias("row")).alias("member"),
        F.xxhash64(text).alias("digest"), F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("n_bytes"))


def merge_runs(runs: DataFrame) -> DataFrame:
    """One round: each ``FAN_IN`` neighbouring runs become one, copies collapse."""
    return (runs.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), *_DIGEST)
            .agg(F.max("keeper").alias("keeper"), F.sum("copies").alias("copies")))


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of identical texts it belongs to.

    Columns: ``id_col``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. Rows that repeat an id
    and its text are copies like any other and exactly one row of a group is kept. A
    row without id stays only if no row of its group has an id. An empty table gives
    no rows; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark, work_root(spark))
    digests = text_digests(docs, id_col, text_col).checkpoint()
    merged = digests.select("run", *_DIGEST, F.col("member").alias("keeper"), F.lit(1).cast("bigint").alias("copies"))
    for _ in range(ROUNDS):
        merged = merge_runs(merged)
    # Copies of one text may be a third of this join's left side; the right side has one
    # row for each text, so adaptive execution can split the hot partition.
    return (digests.join(merged.drop("run"), _DIGEST)
            .select(F.col("member.id").alias(id_col), F.col("keeper.id").alias("keep_id"),
                    F.col("copies").alias("group_size"),
                    (F.col("member.row") == F.col("keeper.row")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of identical texts, all columns as they were."""
    found = find_exact_copies(docs, id_col, text_col)
    digest = free_name(docs, "text_digest")
    keepers = found.where("kept").select(F.col(id_col).alias("keeper"), F.col("text_sha256").alias("sha"))
    tagged = docs.withColumn(digest, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    kept = tagged.join(keepers, F.col(id_col).cast("bigint").eqNullSafe(F.col("keeper"))
                       & (F.col(digest) == F.col("sha")), "left_semi")
    # Only rows that repeat an id together with its text are still more than one here.
    return kept.dropDuplicates([id_col, digest]).drop(digest)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
