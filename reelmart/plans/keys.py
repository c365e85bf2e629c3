"""Key lists and detail collection: the extractor's run, as Spark jobs.

Landed id lists arrive as ``key_lines`` (``list_name``, ``line_no``, ``line``).
Every line is one key after stripping surrounding whitespace; blanks and
repeats are kept. A key's position is its 0-based rank by list, then line.
Collecting details looks every key up in the landed answers and numbers the
records found into batches of 100, as the extractor's batch files hold them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import strip_whitespace
from reelmart.operators.enrichment import lookup_by_keys
from reelmart.operators.ordering import batch_number, slice_positions, with_positions
from reelmart.plans.schemas import COLLECTION_SLICE, DEFAULT_SLICE, DETAIL_FIELDS, MAX_BATCH_RECORDS
from reelmart.sinks import versioned
from reelmart.sinks.json_batches import write_json_batches
from reelmart.sources.tables import files_fingerprint, read_table

#: Most waves in which a resumable collection publishes its slices, and the fewest slices in one.
MOST_WAVES, SLICES_PER_WAVE = 8, 8

COLLECTED_COLUMNS = ["seq", "batch", "position", *DETAIL_FIELDS]


def key_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "key_lines")


# ---------------------------------------------------------------- frames

def key_entries_frame(lines: DataFrame, with_position: bool = True) -> DataFrame:
    """Stripped keys beside ``list_name`` and ``line_no``, with their position."""
    entries = lines.select("list_name", "line_no", strip_whitespace("line").alias("key"))
    if not with_position:
        return entries
    return with_positions(entries, ["list_name", "line_no"], "position")


def found_records_frame(entries: DataFrame, latest: DataFrame) -> DataFrame:
    """Key entries that find a valid answer, with the answer's ten fields.

    ``latest`` holds one row per request key, so a key listed twice gives two
    records. The join is on the key; adaptive execution splits the partition
    of a key that is listed very often.
    """
    answers = latest.select("request_key", *DETAIL_FIELDS)
    listed = entries.where(F.col("key") != "")
    return lookup_by_keys(listed, answers, "key", "request_key").select("position", *DETAIL_FIELDS)


def number_records(records: DataFrame, offset: int = 0) -> DataFrame:
    """``seq`` (0-based in key position order, plus ``offset``) and ``batch``."""
    numbered = with_positions(records, ["position"], "seq")
    numbered = numbered.withColumn("seq", F.col("seq") + F.lit(offset))
    return numbered.withColumn("batch", batch_number("seq", MAX_BATCH_RECORDS)).select(*COLLECTED_COLUMNS)


def _latest_valid(spark, tables_dir):
    from reelmart.plans.responses import detail_responses, latest_valid_frame
    return latest_valid_frame(detail_responses(spark, tables_dir))


# ---------------------------------------------------------------- queries

def key_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stripped key per landed line, with its 0-based position in list order."""
    return key_entries_frame(key_lines(spark, tables_dir))


def key_slice(spark: SparkSession, tables_dir: str, start: int = DEFAULT_SLICE[0],
              stop: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Entries with ``start <= position < stop``: one extractor run's share."""
    entries = key_entries_frame(key_lines(spark, tables_dir))
    return slice_positions(entries, "position", start, stop).select("position", "key")


def collect_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed key looked up in the landed answers: the ten raw fields of
    each key's latest valid answer, numbered ``seq`` and grouped into batches of 100."""
    entries = key_entries_frame(key_lines(spark, tables_dir))
    return number_records(found_records_frame(entries, _latest_valid(spark, tables_dir)))


# ---------------------------------------------------------------- jobs

def run_collect_details(spark: SparkSession, tables_dir: str, output_root: str, run_date: str) -> dict:
    """Collect details and write one JSON array file per batch under
    ``<output_root>/run_date=<run_date>/``, replacing that date only.

    Returns the number of successful lookups (records written).
    """
    return write_collected(spark, collect_details(spark, tables_dir), output_root, run_date)


def write_collected(spark: SparkSession, collected: DataFrame, output_root: str, run_date: str) -> dict:
    """Write collected records as :func:`run_collect_details` does."""
    target = posixpath.join(output_root, f"run_date={run_date}")
    write_json_batches(collected, target, "batch", "seq", DETAIL_FIELDS)
    counted = spark.read.text(target).select(
        F.json_array_length("value").alias("n")).agg(F.sum("n")).first()[0]
    return {"succeeded": int(counted or 0), "path": target}


def collect_details_resumable(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                              slice_size: int = COLLECTION_SLICE, slices_per_wave: int | None = None,
                              stop_after_waves: int | None = None, stop_after_slices: int | None = None) -> DataFrame:
    """Detail collection over the whole key list in consecutive position slices
    of ``slice_size`` keys, resumable after a stop.

    All keys that are left are looked up and their records numbered once. The slices are
    then published in waves, at most ``MOST_WAVES`` unless ``slices_per_wave`` says otherwise,
    so a long list takes no more Spark jobs than a short one: their records (partition
    ``slice``), their JSON batch files (``batch_files/slice=<s>/``; a batch that spans two
    slices has a part in each) and last, for each slice, a progress marker with its record
    count. A restart skips every slice that has a marker and continues the record numbering
    from there, so no finished slice is redone, no record is written twice and none is left
    out. ``stop_after_waves`` and ``stop_after_slices`` end the run early (to exercise a restart).

    Returns the combined records, equal to :func:`collect_details`.
    """
    from reelmart.session import work_path
    root = output_root or work_path(spark, "collect_details", _fingerprint(spark, tables_dir))
    records_path = posixpath.join(root, "records")
    files_path = posixpath.join(root, "batch_files")
    progress_path = posixpath.join(root, "progress")

    entries = key_entries_frame(key_lines(spark, tables_dir))
    n_slices = -(-entries.count() // slice_size)
    done = _finished_slices(spark, progress_path)
    slices_per_wave = slices_per_wave or max(SLICES_PER_WAVE, -(-n_slices // MOST_WAVES))
    most = n_slices if stop_after_waves is None else len(done) + stop_after_waves * slices_per_wave
    most = min(most, n_slices if stop_after_slices is None else len(done) + stop_after_slices)
    latest = _latest_valid(spark, tables_dir)
    if len(done) < most:
        left = slice_positions(entries, "position", len(done) * slice_size, most * slice_size)
        found = number_records(found_records_frame(left, latest), sum(done))
        found = found.withColumn("slice", (F.col("position") / F.lit(slice_size)).cast("int")).checkpoint()
        sizes = dict(found.groupBy("slice").count().collect())  # one row for each slice
    while len(done) < most:
        wave = range(len(done), min(len(done) + slices_per_wave, most))
        mine = found.where(F.col("slice").between(wave[0], wave[-1]))
        (mine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice").parquet(records_path))
        write_json_batches(mine, files_path, "batch", "seq", DETAIL_FIELDS, groups=["slice"])
        for number in wave:
            done.append(sizes.get(number, 0))
            versioned.write_marker(spark, posixpath.join(progress_path, f"slice={number:09d}.json"), {"records": done[-1]})
    if not any(done):
        return number_records(found_records_frame(entries.limit(0), latest))
    return (spark.read.parquet(records_path).where(F.col("slice") < len(done))
            .select(*COLLECTED_COLUMNS))


def _fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A folder name for one state of the input: it changes when a file is replaced."""
    return files_fingerprint(key_lines(spark, tables_dir), read_table(spark, tables_dir, "detail_responses"))


def _finished_slices(spark: SparkSession, progress_path: str) -> list[int]:
    """Record counts of the finished slices, from the first up to the first without a marker."""
    names, counts = set(versioned.list_names(spark, progress_path)), []
    while (name := f"slice={len(counts):09d}.json") in names:
        marker = versioned.read_marker(spark, posixpath.join(progress_path, name))
        if marker is None:
            break
        counts.append(marker["records"])
    return counts
