"""Jobs that publish their tables and files and return the rows they published.

Each job owns a folder under the shared work folder, named for the job and for where its
input tables live. A run publishes its tables as a new release there (see
``reelmart.sinks.releases``), so what an earlier run returned stays readable. Results are
read back from what was written; where the files hold less than the result (a key list,
JSON batches), the pinned rows that were written are returned.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import credits, details, keys, landing, listings, marts, responses
from reelmart.plans.schemas import (
    LISTING_GENRES, LISTING_PAGE_CAP, LOCAL_LISTING_GENRES, LOCAL_LISTING_PAGE_CAP,
)
from reelmart.session import work_path
from reelmart.sinks.key_list import write_key_list
from reelmart.sinks.raw_zone import land_raw
from reelmart.sinks.releases import publish_table, release
from reelmart.sources.tables import read_table

log = logging.getLogger(__name__)


def job_path(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder that ``job`` publishes to for the tables at ``tables_dir``."""
    return work_path(spark, "published", hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16], job)


def today() -> str:
    """The UTC calendar date, under which a run's files land."""
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def _landed(spark: SparkSession, rows: DataFrame, root: str, origin: str, fmt: str, dataset: str | None,
            date_column: str) -> DataFrame:
    """Land ``rows`` in the raw zone and read back the dates that they carry."""
    path = land_raw(rows, root, origin, fmt, dataset, date_column)
    landed = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    return landed.join(rows.select(date_column).distinct(), date_column, "left_semi").select(*rows.columns)


# ---------------------------------------------------------------- raw zone

def land_credit_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the credits export lines unchanged by landing date; a rerun replaces only its own dates."""
    return _landed(spark, landing.land_credit_exports(spark, tables_dir),
                   job_path(spark, tables_dir, "raw"), "local", "csv", "movies", "run_date")


def land_series_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the series catalogue export beside the film credits, by landing date."""
    lines = landing.export_lines_frame(read_table(spark, tables_dir, "series_lines"))
    return _landed(spark, lines, job_path(spark, tables_dir, "raw"), "local", "csv", "series", "run_date")


def land_detail_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every detail answer unchanged by fetch date; a rerun replaces only its own dates."""
    return _landed(spark, landing.land_detail_responses(spark, tables_dir),
                   job_path(spark, tables_dir, "raw"), "omdb", "json", None, "fetch_date")


def write_raw_zone(spark: SparkSession, tables_dir: str, run_date: str = "2024-12-31") -> DataFrame:
    """Write film and series exports and the listing records of all pages as files at the paths
    and names that the original tools use, and count the records of each file on disk."""
    root = job_path(spark, tables_dir, "raw_files_by_name")
    for table, dataset in (("credit_lines", "Movies"), ("series_lines", "Series")):
        landing.write_export_files(read_table(spark, tables_dir, table), root, dataset)
    records = listings.listing_records(spark, tables_dir, LISTING_GENRES, None).checkpoint()
    for genre in LISTING_GENRES:
        landing.write_listing_files(records, root, genre, run_date)
    return landing.raw_file_counts(spark, root).checkpoint()


# ---------------------------------------------------------------- trusted tables

def trusted_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trusted credits table, a single file, and return it."""
    with release(spark, job_path(spark, tables_dir, "trusted_credits")) as folder:
        path = posixpath.join(folder, "trusted")
        credits.publish_trusted_credits(spark, tables_dir, path)
    return spark.read.parquet(path)


def trusted_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trusted details table, a single file, and return it. Unreadable batch
    files are listed in the table ``unreadable`` beside it and counted in the log."""
    with release(spark, job_path(spark, tables_dir, "trusted_details")) as folder:
        path = posixpath.join(folder, "trusted")
        result = details.publish_trusted_details(spark, tables_dir, path, posixpath.join(folder, "unreadable"))
    log.info("%d batch files could not be read", result["quarantined_files"])
    return spark.read.parquet(path)


def trusted_details_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six-column trusted details table, four files, and return it."""
    with release(spark, job_path(spark, tables_dir, "trusted_details_narrow")) as folder:
        path = posixpath.join(folder, "trusted")
        details.publish_trusted_details_narrow(spark, tables_dir, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- stars and bridges

def _star(spark: SparkSession, tables_dir: str, star: str, table: str) -> DataFrame:
    """Publish the dimension, then the fact joined to it, and return one of them."""
    trusted = details.trusted_details(spark, tables_dir).checkpoint()
    with release(spark, job_path(spark, tables_dir, f"{star}_{table}")) as folder:
        paths = marts.publish_star(spark, trusted, star, folder)
    return spark.read.parquet(paths[table])


def box_office_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the box-office star and return its fact."""
    return _star(spark, tables_dir, "box_office", "fact")


def box_office_director_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the box-office star and return its director dimension."""
    return _star(spark, tables_dir, "box_office", "dimension")


def ratings_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ratings star and return its fact."""
    return _star(spark, tables_dir, "ratings", "fact")


def ratings_director_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ratings star and return its director dimension."""
    return _star(spark, tables_dir, "ratings", "dimension")


def complete_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star of films with all ten values and return its fact."""
    return _star(spark, tables_dir, "complete", "fact")


def complete_director_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star of films with all ten values and return its director dimension."""
    return _star(spark, tables_dir, "complete", "dimension")


def country_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the bridge from film titles to production countries and return it."""
    return publish_table(spark, marts.country_bridge(spark, tables_dir), job_path(spark, tables_dir, "country_bridge"))


def country_bridge_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the country bridge keyed by title id as well and return it."""
    return publish_table(spark, marts.country_bridge_by_id(spark, tables_dir),
                     job_path(spark, tables_dir, "country_bridge_by_id"))


def language_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the bridge from film titles to spoken languages and return it."""
    return publish_table(spark, marts.language_bridge(spark, tables_dir), job_path(spark, tables_dir, "language_bridge"))


def language_bridge_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the language bridge keyed by title id as well and return it."""
    return publish_table(spark, marts.language_bridge_by_id(spark, tables_dir),
                     job_path(spark, tables_dir, "language_bridge_by_id"))


# ---------------------------------------------------------------- lookups

def candidate_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the candidate ids as a key list, one per line, and return them. A missing id
    is part of the result but not of the list."""
    ids = credits.candidate_film_ids(spark, tables_dir).checkpoint()
    with release(spark, job_path(spark, tables_dir, "candidate_film_ids")) as folder:
        write_key_list(ids, "id", posixpath.join(folder, "key_list"))
    return ids


def collect_details(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Write the details of every listed key as JSON files of 100 records under the run
    date (today), replacing that date only, and return the records. The number of
    successful lookups goes to the log."""
    collected = keys.collect_details(spark, tables_dir).checkpoint()
    result = keys.write_collected(spark, collected, job_path(spark, tables_dir, "collect_details"), run_date or today())
    log.info("%d lookups succeeded", result["succeeded"])
    return collected


def upsert_current_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid answers into the current-details table and return it."""
    updates = responses.upsert_current_details(spark, tables_dir)
    return spark.read.parquet(responses.merge_current_details(
        spark, updates, job_path(spark, tables_dir, "current_details")))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unusable answers apart from valid ones and return them with the reason."""
    with release(spark, job_path(spark, tables_dir, "response_quarantine")) as folder:
        path = posixpath.join(folder, "quarantine")
        responses.publish_response_quarantine(spark, tables_dir, posixpath.join(folder, "valid"), path)
    return spark.read.parquet(path).drop("body")


def batch_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy unreadable batch files aside from the readable ones and list them with the reason."""
    with release(spark, job_path(spark, tables_dir, "batch_file_quarantine")) as folder:
        path = posixpath.join(folder, "quarantine")
        details.publish_batch_file_quarantine(spark, tables_dir, posixpath.join(folder, "readable"), path)
    return spark.read.parquet(path).select("file_path", "landed_at", "reason", "chars")


# ---------------------------------------------------------------- listings

def _listing(spark: SparkSession, tables_dir: str, job: str, genres: list[int], cap: int,
             run_date: str | None) -> DataFrame:
    records = listings.listing_records(spark, tables_dir, genres, cap).checkpoint()
    listings.write_genre_listing(spark, records, job_path(spark, tables_dir, job), run_date or today(), genres)
    return records.select(*listings.RECORD_COLUMNS)


def enrich_genre_listing(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Write the listing records of Fantasy and Sci-Fi films, up to page 3, as JSON files of
    at most 100 records, one dataset per genre and run date (today), and return them."""
    return _listing(spark, tables_dir, "enrich_genre_listing", LISTING_GENRES, LISTING_PAGE_CAP, run_date)


def enrich_listing_six_pages(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """As :func:`enrich_genre_listing`, for Fantasy films only and up to page 6."""
    return _listing(spark, tables_dir, "enrich_listing_six_pages", LOCAL_LISTING_GENRES, LOCAL_LISTING_PAGE_CAP,
                    run_date)
