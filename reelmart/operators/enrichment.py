"""Enrichment against landed lookup answers: validity, latest answer per key,
id resolution and keyed lookups.

A live lookup has one answer per key; a table of landed answers can hold many.
Picking the latest is a grouped ``max_by`` over a struct of ordering columns,
which Spark aggregates partially in every task before the shuffle, so a key
fetched very often costs one row per task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json import json_fields
from reelmart.functions.text import ColumnOrName, _col, is_true_flag, strip_whitespace

VALID = "valid"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> DataFrame:
    """One row per ``keys`` value: the row that is greatest in ``order_by``
    (compared left to right; list a unique column last to break ties)."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[_col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def response_outcome(body: ColumnOrName, flag: str = "Response") -> Column:
    """Classify a lookup answer: ``'empty'`` (null or blank), ``'not_json'`` (not
    a JSON object), ``'no_flag'`` (flag missing or null), ``'rejected'`` (flag
    not ``true`` in any case) or ``'valid'``."""
    return _outcome(_col(body), json_fields(body, [flag]), flag)


def _outcome(text: Column, doc: Column, flag: str) -> Column:
    flag_text = doc[flag]
    return (F.when(text.isNull() | (strip_whitespace(text) == ""), F.lit("empty"))
            .when(doc.isNull(), F.lit("not_json"))
            .when(flag_text.isNull(), F.lit("no_flag"))
            .when(~is_true_flag(flag_text), F.lit("rejected"))
            .otherwise(F.lit(VALID)))


def with_payload(df: DataFrame, body: str, fields: Sequence[str], flag: str = "Response") -> DataFrame:
    """Add ``outcome`` and the listed payload fields (as text) of a JSON body."""
    # Generated, so that filters on the outcome stay above the parse and a body is parsed once.
    parsed = df.select("*", F.explode(F.array(json_fields(body, [*fields, flag]))).alias("_doc"))
    doc = F.col("_doc")
    return parsed.select(*df.columns, _outcome(_col(body), doc, flag).alias("outcome"),
                         *[doc[f].alias(f) for f in fields])


def valid_responses(df: DataFrame, body: str, fields: Sequence[str], flag: str = "Response") -> DataFrame:
    """Answers whose body is a JSON object with a true flag, with the listed
    payload fields as text; everything else is dropped."""
    return with_payload(df, body, fields, flag).where(F.col("outcome") == VALID).drop("outcome")


def resolve_ids(df: DataFrame, crosswalk: DataFrame, key: str, resolved: str) -> DataFrame:
    """Translate ``key`` through a crosswalk with one row per key; unmapped rows
    stay with a null ``resolved``."""
    return df.join(crosswalk.select(key, resolved), key, "left")


def enrich_optional(df: DataFrame, lookup: DataFrame, df_key: str, lookup_key: str,
                    fields: Sequence[str]) -> DataFrame:
    """Add ``fields`` from ``lookup`` (one row per ``lookup_key``) where
    ``df_key`` is neither null nor empty; every row is kept, unmatched ones with
    nulls, so no row ever takes another row's values."""
    probe = F.nullif(F.col(df_key), F.lit(""))
    right = lookup.select(F.col(lookup_key).alias("_lookup_key"), *fields)
    return df.join(right, probe == F.col("_lookup_key"), "left").drop("_lookup_key")


def lookup_by_keys(keys: DataFrame, answers: DataFrame, key: str, answer_key: str) -> DataFrame:
    """One record per key row that has an answer (``answers`` holds one row per
    ``answer_key``); keys without one are dropped, repeated keys repeat."""
    return keys.join(answers.withColumnRenamed(answer_key, key), key, "inner")
