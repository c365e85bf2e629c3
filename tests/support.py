"""Helpers for the tests: table folders, a DuckDB connection over the same
tables, and an order-insensitive comparison of results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

TABLES = ["credit_lines", "detail_responses", "detail_batches", "listing_pages", "id_crosswalk", "key_lines", "series_lines"]


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from ``TEST_DATA_DIR``)."""
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str) -> str:
    return str(data_root() / name)


def duckdb_connection(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    """Rows as a multiset of tuples; floats to 6 significant digits, timestamps as UTC."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark={sum(a.values())} duckdb={sum(b.values())} only_spark={only_a} only_duckdb={only_b}"
