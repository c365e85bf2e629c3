"""Date expressions for raw-zone layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import ColumnOrName, _col

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def format_run_date(d: ColumnOrName, pattern: str = "yyyy/MM/dd") -> Column:
    """A processing date as path text, ``yyyy/MM/dd`` or ``yyyy_MM_dd``."""
    return F.date_format(_col(d), pattern)


def path_run_date(path: ColumnOrName, prefix: str) -> Column:
    """The date in the ``yyyy/MM/dd`` segments that follow ``prefix`` in a path;
    null when the path lacks them or they are not a valid date."""
    pattern = "(?:^|/)" + prefix.strip("/") + r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
    year = F.regexp_extract(_col(path), pattern, 1)
    month = F.regexp_extract(_col(path), pattern, 2)
    day = F.regexp_extract(_col(path), pattern, 3)
    return F.when(year != "", F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd"))
