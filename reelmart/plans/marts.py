"""Refined film marts: three star schemas over trusted details, two bridge tables
and the reports built on them.

Each star keeps the trusted rows complete in its required columns, numbers the
distinct ``Director`` strings densely from 0 in code point order (a co-director
list is one member) and swaps the director text in the fact for that id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.cleaning import require_non_null
from reelmart.operators.modeling import build_bridge, build_dimension, build_star, distinct_elements
from reelmart.operators.ordering import with_positions
from reelmart.operators.profiling import describe_columns
from reelmart.plans.details import trusted_details, trusted_details_int32
from reelmart.plans.schemas import LIST_SEPARATOR, STAR_ID, STAR_KEY, STARS

# The order in which fact rows are listed.
PREVIEW_ORDER = ["imdbID", "Title", "Year", "Runtime", "Country", "Language", STAR_ID, "BoxOffice", "imdbRating",
                 "imdbVotes"]


def star_frames(trusted: DataFrame, star: str, pin: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(fact, dimension)`` of the named star over a trusted-details frame
    (computed from raw batches, so its kept rows are pinned by default)."""
    spec = STARS[star]
    return build_star(trusted, spec["required"], STAR_KEY, STAR_ID, spec["fact"], pin=pin)


def star_rows(trusted: DataFrame, star: str) -> DataFrame:
    """The rows of the named star's fact before the director is swapped for its
    id: trusted rows complete in the star's required columns, repeats kept."""
    spec = STARS[star]
    return require_non_null(trusted, spec["required"]).select(*spec["fact"], STAR_KEY)


def publish_star(spark: SparkSession, trusted: DataFrame, star: str, root: str) -> dict[str, str]:
    """Publish the named star under ``root``: ``<star>_director_dim`` first,
    then ``<star>_fact`` joined to the dimension as published, so the fact's
    ids always agree with the dimension on disk. Returns the two paths."""
    import posixpath
    from reelmart.operators.modeling import attach_surrogate_key
    from reelmart.sinks.parquet import write_parquet
    spec = STARS[star]
    kept = require_non_null(trusted, spec["required"])
    dim_path = posixpath.join(root, f"{star}_director_dim")
    fact_path = posixpath.join(root, f"{star}_fact")
    write_parquet(build_dimension(kept, STAR_KEY, STAR_ID), dim_path)
    published = spark.read.parquet(dim_path)
    fact = attach_surrogate_key(kept.select(*spec["fact"], STAR_KEY), published, STAR_KEY, STAR_ID)
    write_parquet(fact.select(*spec["fact"], STAR_ID), fact_path)
    return {"dimension": dim_path, "fact": fact_path}


def _fact(spark, tables_dir, star):
    return star_frames(trusted_details(spark, tables_dir), star)[0]


def _dim(spark, tables_dir, star):
    spec = STARS[star]
    kept = require_non_null(trusted_details(spark, tables_dir), spec["required"])
    return build_dimension(kept, STAR_KEY, STAR_ID)


def box_office_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with a box-office figure; director replaced by its surrogate id."""
    return _fact(spark, tables_dir, "box_office")


def box_office_director_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director dimension of the box-office star."""
    return _dim(spark, tables_dir, "box_office")


def box_office_fact_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box-office fact with box office read as a 32-bit integer, so amounts
    above 2^31-1 leave the star (parity with tables published before widening)."""
    return star_frames(trusted_details_int32(spark, tables_dir), "box_office")[0]


def ratings_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with a rating and a vote count; director replaced by its surrogate id."""
    return _fact(spark, tables_dir, "ratings")


def ratings_director_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director dimension of the ratings star."""
    return _dim(spark, tables_dir, "ratings")


def complete_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with a value in all ten columns; director replaced by its surrogate id."""
    return _fact(spark, tables_dir, "complete")


def complete_director_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director dimension of the complete star."""
    return _dim(spark, tables_dir, "complete")


def box_office_with_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which films have a known box-office figure, and who directed them: the
    box-office fact joined back to its dimension (one row per fact row)."""
    fact, dim = star_frames(trusted_details(spark, tables_dir), "box_office")
    return fact.join(dim, STAR_ID, "inner").select("imdbID", "Title", "Year", "Director", "BoxOffice")


def star_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rows of all three stars with their directors, numbered from 1 within each
    star in one stated order, so that a page is a range of positions."""
    trusted = trusted_details(spark, tables_dir).checkpoint()
    parts = []
    for star in STARS:
        rows = star_rows(trusted, star)
        members = build_dimension(rows, STAR_KEY, STAR_ID)
        listed = rows.join(members, STAR_KEY, "left")
        order = [c for c in PREVIEW_ORDER if c in listed.columns]
        parts.append(with_positions(listed, order, "_position").withColumn("star", F.lit(star)))
    listed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return listed.select("star", (F.col("_position") + 1).alias("position"), "imdbID", "Title", "Year", "Runtime",
                         "Country", "Language", STAR_ID, STAR_KEY, "BoxOffice", "imdbRating", "imdbVotes")


# ---------------------------------------------------------------- bridges

def country_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per film title and production country."""
    return build_bridge(trusted_details(spark, tables_dir), ["Title"], "Country", LIST_SEPARATOR)


def country_bridge_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country bridge keyed by title id as well as title."""
    return build_bridge(trusted_details(spark, tables_dir), ["imdbID", "Title"], "Country", LIST_SEPARATOR)


def language_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per film title and spoken language."""
    return build_bridge(trusted_details(spark, tables_dir), ["Title"], "Language", LIST_SEPARATOR)


def language_bridge_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language bridge keyed by title id as well as title."""
    return build_bridge(trusted_details(spark, tables_dir), ["imdbID", "Title"], "Language", LIST_SEPARATOR)


def publish_bridges(spark: SparkSession, tables_dir: str, root: str) -> dict[str, int]:
    """Replace the four published bridge tables under ``root`` (country and
    language, by title and by title id) from one pinned trusted snapshot;
    returns their row counts."""
    import posixpath
    from reelmart.sinks.parquet import write_parquet
    trusted = trusted_details(spark, tables_dir).checkpoint(eager=True)
    counts = {}
    for column, name in (("Country", "country_bridge"), ("Language", "language_bridge")):
        for keys, suffix in ((["Title"], ""), (["imdbID", "Title"], "_by_id")):
            path = posixpath.join(root, name + suffix)
            write_parquet(build_bridge(trusted, keys, column, LIST_SEPARATOR), path)
            counts[name + suffix] = spark.read.parquet(path).count()
    return counts


# ---------------------------------------------------------------- reports

def _elements(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Each row once per distinct element of its packed list."""
    return distinct_elements(df, column, LIST_SEPARATOR, alias)


def box_office_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-office totals per production country over the box-office fact."""
    fact = star_rows(trusted_details(spark, tables_dir), "box_office")
    return (_elements(fact, "Country", "country").groupBy("country").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("BoxOffice").cast("bigint").alias("total_box_office"),
        F.max("BoxOffice").cast("bigint").alias("max_box_office")))


def top_box_office_films(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-grossing fact rows, ranked from 1.

    A top-k: every task keeps its own best ``n`` rows and only those meet.
    """
    order = [F.col("BoxOffice").desc(), "imdbID", "Title", "Year", "Runtime", "Country", "Language"]
    top = star_rows(trusted_details(spark, tables_dir), "box_office").orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "imdbID", "Title", "Year", "BoxOffice")


def director_box_office_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per box-office director member: films, fact rows and box office."""
    fact, dim = star_frames(trusted_details(spark, tables_dir), "box_office")
    totals = fact.groupBy(STAR_ID).agg(
        F.count_distinct("imdbID").alias("films"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("BoxOffice").cast("bigint").alias("total_box_office"),
        F.max("BoxOffice").cast("bigint").alias("max_box_office"))
    return dim.join(totals, STAR_ID, "inner").select(
        STAR_ID, STAR_KEY, "films", "fact_rows", "total_box_office", "max_box_office")


def director_rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ratings-star director member: distinct films, fact rows, mean
    rating, total votes and vote-weighted rating (null when no votes)."""
    fact, dim = star_frames(trusted_details(spark, tables_dir), "ratings")
    rating = F.col("imdbRating").cast("double")
    totals = fact.groupBy(STAR_ID).agg(
        F.count_distinct("imdbID").alias("films"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg(rating).alias("mean_rating"),
        F.sum(F.col("imdbVotes").cast("bigint")).alias("total_votes"),
        F.sum(rating * F.col("imdbVotes").cast("double")).alias("_weighted"))
    return dim.join(totals, STAR_ID, "inner").select(
        STAR_ID, STAR_KEY, "films", "fact_rows", "mean_rating",
        F.col("total_votes").cast("bigint").alias("total_votes"),
        F.when(F.col("total_votes") != 0, F.col("_weighted") / F.col("total_votes")).alias("weighted_rating"))


def box_office_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year of the box-office fact: rows, distinct films, total
    and largest box office."""
    rows = star_rows(trusted_details(spark, tables_dir), "box_office")
    return rows.groupBy("Year").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("imdbID").alias("films"),
        F.sum("BoxOffice").cast("bigint").alias("total_box_office"),
        F.max("BoxOffice").cast("bigint").alias("max_box_office"))


def rating_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and vote-weighted rating per spoken language over the ratings fact."""
    fact = star_rows(trusted_details(spark, tables_dir), "ratings")
    rating = F.col("imdbRating").cast("double")
    agg = _elements(fact, "Language", "language").groupBy("language").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg(rating).alias("mean_rating"),
        F.sum(F.col("imdbVotes").cast("bigint")).alias("total_votes"),
        F.sum(rating * F.col("imdbVotes").cast("double")).alias("_weighted"))
    return agg.select(
        "language", "fact_rows", "mean_rating", F.col("total_votes").cast("bigint").alias("total_votes"),
        F.when(F.col("total_votes") != 0, F.col("_weighted") / F.col("total_votes")).alias("weighted_rating"))


def describe_complete_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of each complete-fact column."""
    fact = complete_fact(spark, tables_dir)
    return describe_columns(fact, fact.columns)
