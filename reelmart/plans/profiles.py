"""Profiles of trusted details: exact and approximate numeric profiles, the
column inventory and approximate films per country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.cleaning import require_non_null
from reelmart.operators.profiling import approximate_profile, column_info, describe_columns, numeric_profile
from reelmart.functions.text import split_list
from reelmart.plans.details import trusted_details
from reelmart.plans.marts import star_frames
from reelmart.plans.schemas import DETAIL_NUMERIC_COLUMNS, LIST_SEPARATOR, NARROW_DETAIL_FIELDS


def profile_trusted_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, exact interpolated quartiles and
    max of each numeric trusted-details column."""
    return numeric_profile(trusted_details(spark, tables_dir), DETAIL_NUMERIC_COLUMNS)


def approx_details_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and distinct counts of the numeric columns, from
    sketches of bounded size, for inputs too large for exact percentiles.

    Quartile ranks are within 0.001 n (``accuracy`` 1000) and distinct counts
    within 5% at 2.5 standard deviations (``rsd`` 0.02)."""
    return approximate_profile(trusted_details(spark, tables_dir), DETAIL_NUMERIC_COLUMNS)


def describe_detail_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of every column of trusted details, of
    their six-column variant and of the complete star's director dimension."""
    trusted = trusted_details(spark, tables_dir).checkpoint()
    tables = {"trusted_details": trusted,
              "trusted_details_narrow": trusted.select(*NARROW_DETAIL_FIELDS).distinct(),
              "complete_director_dim": star_frames(trusted, "complete", pin=False)[1]}
    parts = [describe_columns(table).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trusted-details column's type and non-null count beside the row count."""
    return column_info(trusted_details(spark, tables_dir))


def approx_films_per_country(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct films per production country and the exact number
    of (row, country) pairs."""
    rows = require_non_null(trusted_details(spark, tables_dir), ["Title", "Country", "imdbID"])
    pairs = rows.select("imdbID", F.explode(split_list("Country", LIST_SEPARATOR)).alias("country"))
    return pairs.groupBy("country").agg(
        F.approx_count_distinct("imdbID", rsd).cast("bigint").alias("films"),
        F.count(F.lit(1)).alias("rows"))


def profile_parquet(spark: SparkSession, path: str, preview_rows: int = 50) -> dict[str, DataFrame]:
    """Inspect any Parquet table: the numeric profile of its numeric columns, its
    column inventory and a preview of its first rows in column order."""
    from pyspark.sql.types import NumericType
    from reelmart.operators.ordering import preview
    df = spark.read.parquet(path)
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return {
        "numeric_profile": numeric_profile(df, numeric) if numeric else None,
        "column_info": column_info(df),
        "preview": preview(df, preview_rows, df.columns),
    }
