"""String expressions: sentinels, digit stripping, list splitting, flags."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if(c: ColumnOrName, sentinel: str = "N/A") -> Column:
    """Null when the whole value equals ``sentinel`` exactly; otherwise unchanged.

    ``'n/a'`` and ``'N/A, France'`` are kept: the match is exact and case-sensitive.
    """
    return F.nullif(_col(c), F.lit(sentinel))


def digits_only(c: ColumnOrName) -> Column:
    """Delete every character but the ASCII digits 0-9.

    Lossy by design: ``'1 h 30 min'`` gives ``'130'``, ``'$1,234.50'`` gives
    ``'123450'`` and ``'-5'`` gives ``'5'``.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace: spaces, tabs, carriage returns and
    newlines (``trim`` alone removes only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def drop_trailing_cr(c: ColumnOrName) -> Column:
    """Drop one carriage return at the very end of a line, if present."""
    col = _col(c)
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def split_list(c: ColumnOrName, sep: str) -> Column:
    """Split packed multi-valued text on the literal separator ``sep``.

    Elements are neither trimmed nor deduplicated; an empty value yields one
    empty element and null yields null.
    """
    return F.split(_col(c), re.escape(sep), -1)


def year_prefix(c: ColumnOrName) -> Column:
    """First four characters of a date string, kept as text (null stays null,
    empty stays empty)."""
    return F.substring(_col(c), 1, 4)


def is_true_flag(c: ColumnOrName) -> Column:
    """True when the text equals ``'true'`` in any letter case; null and anything
    else are false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def batch_file_name(batch: ColumnOrName, style: str = "numbered") -> Column:
    """Name of a batch file: ``batch_<n>.json`` (``style='numbered'``) or a
    random ``<uuid>.json`` (``style='uuid'``, a fresh name on every run)."""
    if style == "numbered":
        return F.format_string("batch_%d.json", _col(batch))
    if style == "uuid":
        return F.concat(F.expr("uuid()"), F.lit(".json"))
    raise ValueError(f"unknown batch file name style: {style}")
