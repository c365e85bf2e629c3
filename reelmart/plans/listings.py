"""Genre listings: flattening landed listing pages, resolving listing ids to
title ids and building the seven-field listing record per listed film.

Pages land as ``listing_pages`` (``page_id``, ``genre_id``, ``page``,
``fetched_at``, ``body``); the listing-id to title-id lookups as
``id_crosswalk`` (``tmdb_id``, ``fetched_at``, ``body``).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.json import array_elements, is_json_object, parse_json_text
from reelmart.functions.text import year_prefix
from reelmart.operators.enrichment import enrich_optional, latest_per_key, resolve_ids
from reelmart.plans.schemas import (
    LISTING_GENRES, LISTING_PAGE_CAP,
)
from reelmart.sinks.json_batches import write_json_batches
from reelmart.sources.tables import read_table
from reelmart.operators.ordering import batch_number, with_positions

LISTING_COLUMNS = ["genre_id", "page", "position", "tmdb_id", "title", "vote_average", "release_date"]
RECORD_COLUMNS = ["title", "director", "box_office", "ratings", "genre", "runtime", "year_of_publishing"]


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def id_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_crosswalk")


# ---------------------------------------------------------------- frames

def listing_rows_frame(pages: DataFrame, cap: int | None = None,
                       genres: list[int] | None = None) -> DataFrame:
    """One row per result of the latest fetch of each (genre, page).

    A page is read while its number is within ``greatest(1, total_pages)`` of
    its own body (missing counts as 1) and, when given, within ``cap``; page 1
    is always read. Bodies that are not an object with a ``results`` array give
    nothing.
    """
    if genres is not None:
        pages = pages.where(F.col("genre_id").isin(genres))
    latest = latest_per_key(pages.select("genre_id", "page", "fetched_at", "page_id", "body"),
                            ["genre_id", "page"], ["fetched_at", "page_id"])
    doc = parse_json_text("body")
    parsed = latest.select("genre_id", "page", doc.alias("_doc"))
    results = array_elements(F.try_variant_get("_doc", "$.results", "variant"))
    total = F.greatest(F.lit(1), F.try_variant_get("_doc", "$.total_pages", "int"))
    limit = total if cap is None else F.least(F.lit(cap), total)
    kept = parsed.where(is_json_object("_doc") & results.isNotNull() & (F.col("page") <= limit))
    exploded = kept.select("genre_id", "page", F.posexplode(results).alias("_pos", "_r"))
    return exploded.select(
        "genre_id", "page", F.col("_pos").cast("int").alias("position"),
        F.try_variant_get("_r", "$.id", "bigint").alias("tmdb_id"),
        F.try_variant_get("_r", "$.title", "string").alias("title"),
        F.try_variant_get("_r", "$.vote_average", "double").alias("vote_average"),
        F.try_variant_get("_r", "$.release_date", "string").alias("release_date"))


def crosswalk_frame(crosswalk: DataFrame) -> DataFrame:
    """Per listing id, the title id of its latest crosswalk answer (ties to the
    greater body text); null when that answer's id is null, empty or unreadable."""
    latest = latest_per_key(crosswalk.select("tmdb_id", "fetched_at", "body"), ["tmdb_id"],
                            ["fetched_at", "body"])
    imdb = F.try_variant_get(parse_json_text("body"), "$.imdb_id", "string")
    return latest.select("tmdb_id", F.nullif(imdb, F.lit("")).alias("imdb_id"))


def resolved_rows_frame(pages: DataFrame, crosswalk: DataFrame, cap: int | None = None,
                        genres: list[int] | None = None) -> DataFrame:
    """Listed rows with the title id their listing id resolves to (or null)."""
    rows = listing_rows_frame(pages, cap, genres)
    return resolve_ids(rows, crosswalk_frame(crosswalk), "tmdb_id", "imdb_id")


def listing_records_frame(pages: DataFrame, crosswalk: DataFrame, responses: DataFrame,
                          genres: list[int], cap: int | None) -> DataFrame:
    """The seven-field listing record per listed result of the chosen genres.

    Only answers to listed ids are parsed, and only for the three fields used."""
    from reelmart.plans.responses import latest_valid_frame
    resolved = resolved_rows_frame(pages, crosswalk, cap, genres)
    listed = resolved.select(F.col("imdb_id").alias("request_key")).distinct()
    answers = latest_valid_frame(responses.join(listed, "request_key", "left_semi"),
                                 ["Director", "BoxOffice", "Runtime"]).select(
        "request_key", F.col("Director").alias("director"), F.col("BoxOffice").alias("box_office"),
        F.col("Runtime").alias("runtime"))
    enriched = enrich_optional(resolved, answers, "imdb_id", "request_key",
                               ["director", "box_office", "runtime"])
    return enriched.select(
        "title", "director", "box_office", F.col("vote_average").alias("ratings"),
        F.col("genre_id").alias("genre"), "runtime",
        year_prefix("release_date").alias("year_of_publishing"),
        "page", "position")


# ---------------------------------------------------------------- queries

def listing_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listing pages flattened to one row per listed film (latest fetch
    of each page, pages within the reported total)."""
    return listing_rows_frame(listing_pages(spark, tables_dir)).select(*LISTING_COLUMNS)


def resolve_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed film's listing id translated to its title id; unmapped films stay."""
    rows = resolved_rows_frame(listing_pages(spark, tables_dir), id_crosswalk(spark, tables_dir))
    return rows.select("genre_id", "page", "position", "tmdb_id", "imdb_id")


def unmapped_listing_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids with no usable title id, how often they are listed, and
    whether any crosswalk answer exists for them."""
    crosswalk = id_crosswalk(spark, tables_dir)
    rows = resolved_rows_frame(listing_pages(spark, tables_dir), crosswalk)
    unmapped = rows.where(F.col("imdb_id").isNull()).groupBy("tmdb_id").agg(
        F.count(F.lit(1)).alias("listings"))
    seen = crosswalk.select("tmdb_id").distinct().withColumn("has_crosswalk", F.lit(True))
    return unmapped.join(seen, "tmdb_id", "left").select(
        "tmdb_id", "listings", F.coalesce("has_crosswalk", F.lit(False)).alias("has_crosswalk"))


def listing_records(spark: SparkSession, tables_dir: str, genres: list[int], cap: int | None) -> DataFrame:
    """Listing records of the chosen genres up to page ``cap`` (None: all), with page and position."""
    from reelmart.plans.responses import detail_responses
    return listing_records_frame(listing_pages(spark, tables_dir), id_crosswalk(spark, tables_dir),
                                 detail_responses(spark, tables_dir), genres, cap)


def enrich_genre_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing records of Fantasy (14) and Sci-Fi (878) films, up to page 3."""
    return listing_records(spark, tables_dir, LISTING_GENRES, LISTING_PAGE_CAP).select(*RECORD_COLUMNS)


def listing_genre_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested genre: listed rows, distinct films, rows mapped to a title
    id and rows enriched with a valid detail answer."""
    from reelmart.plans.responses import detail_responses, valid_keys_frame
    rows = resolved_rows_frame(listing_pages(spark, tables_dir), id_crosswalk(spark, tables_dir))
    valid = valid_keys_frame(detail_responses(spark, tables_dir)).select(
        F.col("request_key").alias("imdb_id"), F.lit(True).alias("_hit"))
    marked = rows.join(valid, "imdb_id", "left")
    return marked.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.count_distinct("tmdb_id").alias("films"),
        F.count_if(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")).cast("bigint").alias("mapped_rows"),
        F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).cast("bigint").alias("enriched_rows"))


# ---------------------------------------------------------------- jobs

def run_genre_listing(spark: SparkSession, tables_dir: str, output_root: str, run_date: str,
                      genres: list[int] = LISTING_GENRES, cap: int = LISTING_PAGE_CAP,
                      batch_size: int = 100) -> dict:
    """Write each genre's listing records as JSON array files of at most
    ``batch_size`` records, one dataset per genre and run date:
    ``<output_root>/genre=<g>/run_date=<d>/batch=<n>/``. Rerunning a date
    replaces that genre's date only."""
    records = listing_records(spark, tables_dir, genres, cap).checkpoint()
    return write_genre_listing(spark, records, output_root, run_date, genres, batch_size)


def write_genre_listing(spark: SparkSession, records: DataFrame, output_root: str, run_date: str,
                        genres: list[int], batch_size: int = 100) -> dict:
    """Write pinned listing records as :func:`run_genre_listing` does; returns records per genre."""
    counts = {}
    for genre in genres:
        mine = records.where(F.col("genre") == genre)
        numbered = with_positions(mine, ["page", "position"], "seq")
        numbered = numbered.withColumn("batch", batch_number("seq", batch_size))
        target = posixpath.join(output_root, f"genre={genre}", f"run_date={run_date}")
        write_json_batches(numbered, target, "batch", "seq", RECORD_COLUMNS)
        counts[genre] = spark.read.text(target).select(
            F.json_array_length("value").alias("n")).agg(F.sum("n")).first()[0] or 0
    return counts
