"""Dimensional modelling: dimensions with surrogate keys, facts and bridge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import split_list
from reelmart.operators.cleaning import require_non_null
from reelmart.operators.ordering import assign_ids


def build_dimension(df: DataFrame, natural_key: str, id_name: str,
                    partitions: int | None = None) -> DataFrame:
    """Distinct values of ``natural_key``, each with a dense id from 0 in
    ascending code point order of the key (stable for the same input)."""
    members = df.where(F.col(natural_key).isNotNull()).select(natural_key).distinct()
    return assign_ids(members, [natural_key], id_name, partitions).select(natural_key, id_name)


def attach_surrogate_key(fact: DataFrame, dim: DataFrame, natural_key: str, id_name: str) -> DataFrame:
    """Replace ``natural_key`` in ``fact`` with the dimension's ``id_name``.

    A left join, so the row count never changes. Adaptive execution broadcasts
    the dimension when its measured size is small and otherwise sort-merges,
    splitting skewed fact partitions (one director may own a large share of
    rows) across tasks.
    """
    return fact.join(dim.select(natural_key, id_name), natural_key, "left").drop(natural_key)


def build_star(df: DataFrame, required: Sequence[str], natural_key: str, id_name: str,
               fact_columns: Sequence[str], pin: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fact and dimension over the rows complete in ``required``.

    Returns ``(fact, dimension)``; the fact keeps every kept row (repeats too)
    with ``natural_key`` swapped for ``id_name`` and columns ``fact_columns``.
    Both are derived from the kept rows; ``pin`` checkpoints those rows first,
    so an expensive input (parsing raw batches, say) is computed once, not once
    for the dimension and again for the fact.
    """
    kept = require_non_null(df, required).select(*fact_columns, natural_key)
    if pin:
        kept = kept.checkpoint(eager=True)
    dim = build_dimension(kept, natural_key, id_name)
    fact = attach_surrogate_key(kept.select(*fact_columns, natural_key), dim, natural_key, id_name)
    return fact.select(*fact_columns, id_name), dim


def build_bridge(df: DataFrame, keys: Sequence[str], column: str, sep: str = ", ") -> DataFrame:
    """One row per element of the packed list in ``column``, beside ``keys``.

    Rows missing a key or the list are dropped first. Repeated and empty
    elements survive and nothing is trimmed; no shuffle is needed.
    """
    kept = require_non_null(df, [*keys, column])
    return kept.select(*keys, F.explode(split_list(column, sep)).alias(column))


def distinct_elements(df: DataFrame, column: str, sep: str, alias: str) -> DataFrame:
    """One row per distinct element of each row's packed list (other columns kept),
    so an element repeated within one list counts once for that row."""
    return (df.withColumn(alias, F.explode(F.array_distinct(split_list(column, sep)))))
