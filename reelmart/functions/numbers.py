"""Lenient typing: text to numbers without ever failing a row.

Every function returns null for input it cannot read, in ANSI mode and out of it:
a regular expression decides what is readable and ``try_cast`` handles range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import ColumnOrName, _col, digits_only

# Optional spaces, optional sign, digits, optional fraction, optional spaces.
# Group 1 is the integer part.
_LENIENT_INTEGER = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *$"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def _finite(c: Column) -> Column:
    """Numbers too large for their type read as infinity; they are null here."""
    return F.when(F.abs(c) < float("inf"), c)


def lenient_integer(c: ColumnOrName, dtype: str = "int") -> Column:
    """The integer part of ``' 2009 '``, ``'+7.9'`` or ``'-3'``; null for anything
    else (``'2011–2014'``, ``'1e3'``, empty) and for values outside ``dtype``."""
    part = F.regexp_extract(_col(c), _LENIENT_INTEGER, 1)
    return _try_cast(F.nullif(part, F.lit("")), dtype)


def digits_to_integer(c: ColumnOrName, dtype: str = "int") -> Column:
    """Keep only the ASCII digits, then read them as ``dtype``; empty or out of
    range gives null (``'$2,500,000,000'`` is null as ``int``, fine as ``bigint``)."""
    return _try_cast(F.nullif(digits_only(c), F.lit("")), dtype)


def plain_integer(c: ColumnOrName, dtype: str = "int") -> Column:
    """Read space-trimmed text that is a plain signed integer; anything else
    (``'\\N'``, ``'7,9'``, ``'1,234'``, overflow) is null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_PLAIN_INTEGER), _try_cast(trimmed, dtype))


def plain_decimal(c: ColumnOrName, dtype: str = "double") -> Column:
    """Read space-trimmed text that is a plain decimal number (no exponent, no
    thousands separator); anything else is null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), _finite(_try_cast(trimmed, dtype)))


def to_float32(c: ColumnOrName) -> Column:
    """A 32-bit float from numeric text; null when the text is not a number
    (including ``'NaN'`` and ``'Infinity'``)."""
    col = _col(c)
    return F.when(col.rlike(_FLOAT_TEXT), _finite(_try_cast(col, "float")))


def number_text(c: ColumnOrName) -> Column:
    """A number written as text: integers in plain decimal, floating point values
    as the shortest plain decimal that reads back to the same value (beyond 20 digits
    before or 18 after the point with an exponent)."""
    text = _col(c).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
