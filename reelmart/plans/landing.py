"""Landing: raw export lines and lookup answers into the dated raw zone, unchanged.

The raw zone is laid out by origin, format and dataset, partitioned by date
(see :mod:`reelmart.sinks.raw_zone`). Landing is idempotent: the same rows land
in the same date partitions, and a rerun replaces exactly the dates it carries.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import format_run_date, utc_date
from reelmart.functions.text import batch_file_name
from reelmart.operators.ordering import assign_batches
from reelmart.plans.listings import RECORD_COLUMNS
from reelmart.sinks.json_batches import batch_payloads
from reelmart.sinks.named_files import count_per_file, write_named_files
from reelmart.sinks.raw_zone import land_raw
from reelmart.sources.tables import read_table


def export_lines_frame(lines: DataFrame) -> DataFrame:
    """Export lines with their landing date (UTC calendar date of ``landed_at``);
    lines are kept byte for byte, headers and carriage returns included."""
    return lines.select(utc_date("landed_at").alias("run_date"), "file_name", "line_no", "line")


def responses_frame(responses: DataFrame) -> DataFrame:
    """Lookup answers with their fetch date (UTC calendar date of ``fetched_at``)."""
    return responses.select(utc_date("fetched_at").alias("fetch_date"), "response_id", "request_key",
                            "fetched_at", "body")


def land_credit_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credits export lines as they land in the raw zone, with ``run_date``."""
    return export_lines_frame(read_table(spark, tables_dir, "credit_lines"))


def land_detail_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail answer as it lands in the raw zone, with ``fetch_date``."""
    return responses_frame(read_table(spark, tables_dir, "detail_responses"))


def write_export_lines(lines: DataFrame, raw_root: str, dataset: str, origin: str = "local",
                       fmt: str = "csv") -> str:
    """Land export lines under ``<raw_root>/<origin>/<fmt>/<dataset>/run_date=<d>/``."""
    return land_raw(export_lines_frame(lines), raw_root, origin, fmt, dataset, "run_date")


def run_land_credit_exports(spark: SparkSession, tables_dir: str, raw_root: str) -> str:
    """Land the credits export (dataset ``movies``) partitioned by landing date."""
    return write_export_lines(read_table(spark, tables_dir, "credit_lines"), raw_root, "movies")


def run_land_series_export(spark: SparkSession, series_lines: DataFrame, raw_root: str) -> str:
    """Land the series catalogue export (dataset ``series``) beside the film
    credits. ``series_lines`` has the export-line layout of ``credit_lines``
    (file_name, line_no, landed_at, line); its content is landed unparsed."""
    return write_export_lines(series_lines, raw_root, "series")


def run_land_detail_responses(spark: SparkSession, tables_dir: str, raw_root: str) -> str:
    """Land every detail answer under origin ``omdb``, format ``json``,
    partitioned by fetch date; late answers go to their own fetch date."""
    frame = land_detail_responses(spark, tables_dir)
    return land_raw(frame, raw_root, "omdb", "json", None, "fetch_date")


# ---------------------------------------------------------------- files at the tools' own paths

def write_export_files(lines: DataFrame, root: str, dataset: str) -> None:
    """Write export lines as the files they came from, below
    ``<root>/Raw/Local/CSV/<dataset>/<yyyy/MM/dd>/``, dated by when they landed (UTC)."""
    path = F.concat_ws("/", format_run_date(utc_date("landed_at")), "file_name")
    write_named_files(lines.withColumn("path", path), posixpath.join(root, "Raw/Local/CSV", dataset), "path", "line", ["line_no"])


def write_listing_files(records: DataFrame, root: str, genre: int, run_date: str, size: int = 100) -> None:
    """Write one genre's listing records, by page and position, as JSON arrays of at most ``size``:
    ``<root>/Raw/TMDB/JSON/<genre>/<yyyy_MM_dd>/batch_<n>.json``. Files of an earlier run of the
    same date go, also where there are fewer now."""
    folder = posixpath.join(root, "Raw/TMDB/JSON", str(genre), run_date.replace("-", "_"))
    numbered = assign_batches(records.where(F.col("genre") == genre), ["page", "position"], size)
    files = batch_payloads(numbered, "batch", "seq", RECORD_COLUMNS).withColumn("path", batch_file_name("batch"))
    write_named_files(files, folder, "path", "payload", replace=True)


def raw_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``records`` of the files below ``<root>/Raw``: lines of an export (first ones
    included), elements of a JSON array."""
    exports = count_per_file(spark, root, "Raw/Local")
    return exports.unionByName(count_per_file(spark, root, "Raw/TMDB", "json_array_length(value)"))
