"""Incremental credits jobs: trusted credits and the candidate id list, kept
current as export lines land."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.credits import genre_substring_test, genre_token_test, split_lines_frame
from reelmart.plans.schemas import CREDIT_COLUMNS, CREDIT_TYPING
from reelmart.operators.cleaning import coerce_columns
from reelmart.streaming.common import (
    append_new_distinct, merge_latest, read_batches, read_latest, run_until_caught_up, stream_root, stream_table,
)

CANDIDATE_SCHEMA = "id string, first_seen timestamp"
CREDIT_SCHEMA = ("id string, tituloPincipal string, tituloOriginal string, anoLancamento int, "
                 "tempoMinutos int, genero string, notaMedia double, numeroVotos int, generoArtista string, "
                 "personagem string, nomeArtista string, anoNascimento int, anoFalecimento int, "
                 "profissao string, titulosMaisConhecidos string")


def stream_trusted_credits(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Trusted credits maintained from the stream of landed export lines.

    Each micro-batch types and filters its lines, collapses repeated rows with a
    hash aggregate (so copies of one row are combined inside each task before
    any shuffle) and appends only rows, equal in all fifteen columns with nulls
    equal, that earlier batches did not output. Progress is in the query's
    checkpoint and each batch writes a folder named for its id, so a restart
    neither skips nor repeats lines. Returns the rows after catching up.
    """
    root = stream_root(spark, "trusted_credits", tables_dir, ["credit_lines"], output_root)
    lines = stream_table(spark, tables_dir, "credit_lines")
    typed = coerce_columns(split_lines_frame(lines, keep=[]), CREDIT_TYPING)
    rows = typed.where(genre_substring_test())
    sink = posixpath.join(root, "trusted_credits")

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_distinct(spark, batch, sink, batch_id, CREDIT_COLUMNS, CREDIT_SCHEMA)

    run_until_caught_up(rows.writeStream.foreachBatch(append), posixpath.join(root, "_checkpoint"))
    return read_batches(spark, sink, CREDIT_SCHEMA).select(*CREDIT_COLUMNS)


def stream_candidate_ids(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The candidate id list grown as export lines land: each Fantasy or Sci-Fi
    id is appended once, with the landing time of the file where it first passed.

    Each micro-batch reduces its passing rows to one row per id (earliest landing) and
    merges them into the list, so an id is listed once however often it lands. If a file
    that landed earlier arrives in a later batch, its time replaces the one held.
    """
    root = stream_root(spark, "candidate_ids", tables_dir, ["credit_lines"], output_root)
    ids_root = posixpath.join(root, "candidate_ids")
    lines = stream_table(spark, tables_dir, "credit_lines")
    fields = split_lines_frame(lines, keep=["landed_at"])
    passing = fields.where(genre_token_test()).select("id", "landed_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("id").agg(F.min("landed_at").alias("first_seen"))
        merge_latest(spark, firsts, ids_root, batch_id, ["id"], [-F.unix_micros("first_seen")])

    run_until_caught_up(passing.writeStream.foreachBatch(merge), posixpath.join(root, "_checkpoint"))
    return read_latest(spark, ids_root, CANDIDATE_SCHEMA)
