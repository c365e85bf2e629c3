"""Readers: landed tables, delimited export lines, JSON batch files and key lists."""

from reelmart.sources.tables import read_table, table_path
from reelmart.sources.delimited import (
    field_count, parse_delimited, scan_delimited, scan_with_header,
)
from reelmart.sources.json_batches import explode_json_arrays, scan_json_batches
from reelmart.sources.key_lists import scan_key_list

__all__ = [
    "read_table", "table_path", "field_count", "parse_delimited", "scan_delimited",
    "scan_with_header", "explode_json_arrays", "scan_json_batches", "scan_key_list",
]
