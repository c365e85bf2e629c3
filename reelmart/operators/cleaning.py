"""Projection, filtering, typing and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import ColumnOrName, _col, null_if, split_list


def contains_any(c: ColumnOrName, terms: Sequence[str]) -> Column:
    """Case-sensitive substring test on any of ``terms``; null never passes."""
    col = _col(c)
    return F.coalesce(reduce(lambda a, b: a | b, [col.contains(t) for t in terms]), F.lit(False))


def has_token(c: ColumnOrName, tokens: Sequence[str], sep: str = ",") -> Column:
    """Exact-token test: after splitting on ``sep`` (no trimming) some element
    equals one of ``tokens``, case-sensitively; null never passes."""
    return F.coalesce(F.arrays_overlap(split_list(c, sep), F.array(*[F.lit(t) for t in tokens])),
                      F.lit(False))


def all_present(columns: Sequence[str]) -> Column:
    """True when every listed column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows complete in ``columns``. Written as ``isNotNull`` predicates so
    the Parquet scan receives them as pushed filters."""
    return df.where(all_present(columns))


def nullify_sentinels(df: DataFrame, columns: Sequence[str], sentinel: str = "N/A") -> DataFrame:
    """Replace the exact ``sentinel`` text with null in the listed text columns."""
    return df.withColumns({c: null_if(c, sentinel) for c in columns})


def coerce_columns(df: DataFrame, spec: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Retype columns in place with lenient expressions; failures become null
    and the row stays."""
    return df.withColumns({name: fn(F.col(name)) for name, fn in spec.items()})


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default), nulls equal to nulls.

    Runs as a partial then final hash aggregate, so repeated rows collapse
    inside each map task before the shuffle.
    """
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Unique values of one column."""
    return df.select(column).distinct()
