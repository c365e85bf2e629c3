"""Incremental listing records: pages, crosswalk answers and detail answers
arrive as three streams; the Fantasy and Sci-Fi listing records follow them."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.enrichment import VALID, latest_per_key, response_outcome
from reelmart.plans.listings import RECORD_COLUMNS, listing_records_frame
from reelmart.plans.schemas import LISTING_GENRES, LISTING_PAGE_CAP
from reelmart.streaming.common import (
    merge_latest, read_latest, run_all_until_caught_up, stream_root, stream_table,
)

# Each stream keeps only the newest row per key; late rows older than what is
# held change nothing.
_STATE = {
    "listing_pages": (["genre_id", "page"], ["fetched_at", "page_id"],
                      "page_id bigint, genre_id int, page int, fetched_at timestamp, body string"),
    "id_crosswalk": (["tmdb_id"], ["fetched_at", "body"],
                     "tmdb_id bigint, fetched_at timestamp, body string"),
    "detail_responses": (["request_key"], ["fetched_at", "response_id"],
                         "response_id bigint, request_key string, fetched_at timestamp, body string"),
}


def stream_listing_enrichment(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Listing records of genres 14 and 878 (pages up to 3) kept current as the
    three inputs land.

    Every input stream is folded into a keyed table holding its newest row per
    key (page, listing id, request key); a refetched page therefore replaces
    that page's rows. The records are the listing-record join over those three
    tables, so no stale row survives a replaced page. Detail answers are kept
    per request key as the newest *valid* answer, since invalid answers never win.
    """
    root = stream_root(spark, "listing_enrichment", tables_dir, list(_STATE), output_root)
    writers = []
    for name, (keys, order, _schema) in _STATE.items():
        table = posixpath.join(root, name)
        source = stream_table(spark, tables_dir, name)
        if name == "detail_responses":
            source = source.where(response_outcome("body") == VALID)

        def fold(batch: DataFrame, batch_id: int, table=table, keys=keys, order=order) -> None:
            merge_latest(spark, latest_per_key(batch, keys, order), table, batch_id, keys, order)

        writers.append((source.writeStream.foreachBatch(fold), posixpath.join(root, f"_checkpoint_{name}")))
    # The three inputs are independent until the final join, so they catch up together.
    run_all_until_caught_up(writers)

    current = {name: read_latest(spark, posixpath.join(root, name), schema)
               for name, (_k, _o, schema) in _STATE.items()}
    records = listing_records_frame(current["listing_pages"], current["id_crosswalk"],
                                    current["detail_responses"], LISTING_GENRES, LISTING_PAGE_CAP)
    return records.select(*RECORD_COLUMNS)
