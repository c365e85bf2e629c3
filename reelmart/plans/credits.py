"""Credits export: parsing landed lines, trusted credits, candidate ids and checks.

The export lands as one row per physical line (``file_name``, ``line_no``,
``landed_at``, ``line``). Line 1 of every file is its header. Data lines are
``|``-separated film x credited-artist rows bound by position to the fifteen
credits columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import drop_trailing_cr
from reelmart.operators.cleaning import coerce_columns, contains_any, dedup_rows, has_token
from reelmart.operators.profiling import describe_columns
from reelmart.plans.schemas import (
    CANDIDATE_GENRES, CREDIT_COLUMNS, CREDIT_NUMERIC_COLUMNS, CREDIT_SEPARATOR, CREDIT_TYPING,
    GENRE_SEPARATOR,
)
from reelmart.sinks.key_list import write_key_list
from reelmart.sinks.parquet import write_single_file
from reelmart.sources.delimited import bind_fields, field_count, parse_delimited, split_fields
from reelmart.sources.tables import read_table

HEADER_LINE = 1


def credit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_lines")


# ---------------------------------------------------------------- frames

def data_lines_frame(lines: DataFrame) -> DataFrame:
    """Data lines only (header dropped), one trailing carriage return removed,
    as column ``text`` beside ``file_name``, ``line_no`` and ``landed_at``."""
    return lines.where(F.col("line_no") != HEADER_LINE).select(
        "file_name", "line_no", *(["landed_at"] if "landed_at" in lines.columns else []),
        drop_trailing_cr("line").alias("text"))


def split_lines_frame(lines: DataFrame, keep: list[str] | None = None, columns: list[str] = CREDIT_COLUMNS) -> DataFrame:
    """Data lines split into the fifteen credits fields, or other ``columns``, all as text."""
    keep = keep if keep is not None else ["file_name", "line_no"]
    data = data_lines_frame(lines)
    # Generated, so that filters on a field stay above the split and a line is split once.
    split = data.select(*keep, F.explode(F.array(split_fields("text", CREDIT_SEPARATOR))).alias("_s"))
    parsed = split.select(*keep, bind_fields("_s", columns).alias("_f"))
    return parsed.select(*keep, *[F.col("_f")[c].alias(c) for c in columns])


def typed_credits_frame(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Data lines as typed credits rows; unreadable numbers become null."""
    return coerce_columns(split_lines_frame(lines, keep), CREDIT_TYPING)


def genre_substring_test():
    return contains_any("genero", CANDIDATE_GENRES)


def genre_token_test():
    return has_token("genero", CANDIDATE_GENRES, GENRE_SEPARATOR)


def kept_credits_frame(lines: DataFrame) -> DataFrame:
    """Fantasy or Sci-Fi rows (substring test), typed, repeats included."""
    return typed_credits_frame(lines, keep=[]).where(genre_substring_test())


def trusted_credits_frame(lines: DataFrame) -> DataFrame:
    """Fantasy or Sci-Fi rows (substring test), typed, exact duplicates removed."""
    return dedup_rows(kept_credits_frame(lines))


def candidate_ids_frame(lines: DataFrame) -> DataFrame:
    """Distinct ids of rows tagged exactly Fantasy or Sci-Fi (token test)."""
    fields = split_lines_frame(lines, keep=[])
    return fields.where(genre_token_test()).select("id").distinct()


# ---------------------------------------------------------------- queries

def parse_credit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed credits rows bound by position to the fixed 15-column schema, one
    per data line (repeats included), beside ``file_name`` and ``line_no``."""
    return typed_credits_frame(credit_lines(spark, tables_dir))


def trusted_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted credits: Fantasy or Sci-Fi rows, typed, exact duplicates removed."""
    return trusted_credits_frame(credit_lines(spark, tables_dir))


def candidate_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of films tagged exactly Fantasy or Sci-Fi: the key list for
    detail lookups."""
    return candidate_ids_frame(credit_lines(spark, tables_dir))


def approx_candidate_id_count(spark: SparkSession, tables_dir: str, rsd: float = 0.008) -> DataFrame:
    """Approximate distinct candidate ids (to size lookup runs), with exact
    passing-row and data-row counts, from one pass without a shuffle.

    The HyperLogLog++ sketch with relative standard deviation ``rsd`` = 0.008
    keeps the estimate within 2% with a margin of 2.5 standard deviations; a
    finer sketch costs markedly more per task for little gain."""
    fields = split_lines_frame(credit_lines(spark, tables_dir), keep=[])
    passing = genre_token_test()
    return fields.agg(
        F.approx_count_distinct(F.when(passing, F.col("id")), rsd).cast("bigint").alias("candidate_ids"),
        F.count_if(passing).cast("bigint").alias("passing_rows"),
        F.count(F.lit(1)).cast("bigint").alias("data_rows"))


def genre_filter_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, genero) pairs the substring genre test keeps but the exact token
    test rejects, with how many data rows carry each pair."""
    fields = split_lines_frame(credit_lines(spark, tables_dir), keep=[])
    return (fields.where(genre_substring_test() & ~genre_token_test())
            .groupBy("id", "genero").agg(F.count(F.lit(1)).alias("rows")))


def credit_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: data lines, short and long lines, repeated lines and
    lines with an unreadable number."""
    lines = credit_lines(spark, tables_dir)
    data = data_lines_frame(lines)
    width = field_count("text", CREDIT_SEPARATOR)
    parsed = data.select("file_name", "text", width.alias("_width"),
                         parse_delimited("text", CREDIT_COLUMNS, CREDIT_SEPARATOR).alias("_f"))
    unreadable = [
        (F.col("_f")[c].isNotNull() & (F.col("_f")[c] != "\\N") & CREDIT_TYPING[c](F.col("_f")[c]).isNull())
        for c in CREDIT_NUMERIC_COLUMNS]
    bad = unreadable[0]
    for u in unreadable[1:]:
        bad = bad | u
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_width") < len(CREDIT_COLUMNS)).alias("short_lines"),
        F.count_if(F.col("_width") > len(CREDIT_COLUMNS)).alias("long_lines"),
        F.count_if(bad).alias("bad_number_lines"))
    # Distinct line texts per file: a two-level aggregate, so one hot file does
    # not have to hold every distinct text in a single task's hash set.
    distinct_texts = (data.select("file_name", "text").distinct()
                      .groupBy("file_name").agg(F.count(F.lit(1)).alias("_distinct")))
    files = lines.select("file_name").distinct()
    report = (files.join(per_file, "file_name", "left").join(distinct_texts, "file_name", "left")
              .na.fill(0, ["data_lines", "short_lines", "long_lines", "bad_number_lines", "_distinct"]))
    return report.select(
        "file_name", F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("short_lines").cast("bigint").alias("short_lines"),
        F.col("long_lines").cast("bigint").alias("long_lines"),
        (F.col("data_lines") - F.col("_distinct")).cast("bigint").alias("duplicate_lines"),
        F.col("bad_number_lines").cast("bigint").alias("bad_number_lines"))


def credits_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast size per film in trusted credits: rows, distinct artists and titles."""
    trusted = trusted_credits(spark, tables_dir)
    return trusted.groupBy("id").agg(
        F.count(F.lit(1)).alias("credit_rows"),
        F.count_distinct("nomeArtista").alias("artists"),
        F.count_distinct("tituloPincipal").alias("titles"))


def describe_parsed_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of every typed credits
    column before the genre filter and dedup (statistics before cleaning)."""
    return describe_columns(typed_credits_frame(credit_lines(spark, tables_dir), keep=[]), CREDIT_COLUMNS)


def describe_trusted_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of every trusted credits column."""
    return describe_columns(trusted_credits(spark, tables_dir), CREDIT_COLUMNS)


# ---------------------------------------------------------------- jobs

def publish_trusted_credits(spark: SparkSession, tables_dir: str, output_path: str) -> int:
    """Replace the trusted credits table at ``output_path`` with a single
    Parquet file; returns its row count."""
    write_single_file(trusted_credits(spark, tables_dir), output_path)
    return spark.read.parquet(output_path).count()


def publish_candidate_ids(spark: SparkSession, tables_dir: str, output_path: str) -> int:
    """Write the candidate ids as a text key list, one id per line."""
    ids = candidate_film_ids(spark, tables_dir)
    write_key_list(ids, "id", output_path)
    return spark.read.text(output_path).count()
