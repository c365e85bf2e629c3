"""Joins between the credits export and the detail lookups.

Credits carry a text title id (``tt0001234``); trusted details carry it as an
integer (``1234``). The credits id is reduced to its ASCII digits and read as
an integer to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import digits_to_integer
from reelmart.plans.credits import credit_lines, kept_credits_frame, parse_credit_lines
from reelmart.plans.details import explode_detail_batches, typed_details_frame
from reelmart.plans.listings import listing_results, unmapped_listing_films


def _credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of trusted credits, repeats included: the reports reduce them to fewer columns."""
    return kept_credits_frame(credit_lines(spark, tables_dir))


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of trusted details, repeats included."""
    return typed_details_frame(explode_detail_batches(spark, tables_dir))


def film_cast_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detailed film's credited artists: distinct (imdbID, Title, artist,
    character, profession) over credits and details rows that share the title number.

    Both sides are reduced to distinct join rows first, so the heavily credited
    film crosses the shuffle as few rows as possible; adaptive execution splits
    what skew remains.
    """
    credits = (_credits(spark, tables_dir)
               .select(digits_to_integer("id", "int").alias("imdbID"), "nomeArtista", "personagem", "profissao")
               .where(F.col("imdbID").isNotNull()).distinct())
    details = _details(spark, tables_dir).select("imdbID", "Title").where(
        F.col("imdbID").isNotNull()).distinct()
    return (details.join(credits, "imdbID", "inner")
            .select("imdbID", "Title", "nomeArtista", "personagem", "profissao"))


def rating_source_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits mean rating against the detail lookups' rating per film, with the gap."""
    credits = (_credits(spark, tables_dir)
               .select(digits_to_integer("id", "int").alias("imdbID"), "notaMedia")
               .where(F.col("imdbID").isNotNull() & F.col("notaMedia").isNotNull()).distinct()
               .groupBy("imdbID").agg(F.avg("notaMedia").alias("credits_rating")))
    details = (_details(spark, tables_dir)
               .select("imdbID", F.col("imdbRating").cast("double").alias("rating"))
               .where(F.col("imdbID").isNotNull() & F.col("rating").isNotNull()).distinct()
               .groupBy("imdbID").agg(F.avg("rating").alias("details_rating")))
    return details.join(credits, "imdbID", "inner").select(
        "imdbID", "credits_rating", "details_rating",
        (F.col("details_rating") - F.col("credits_rating")).alias("gap"))


def recover_unmapped_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title ids for listed films that the crosswalk does not map, found in the credits
    export by title and release year.

    A film gets the id only if all credits rows that match one of its listings name the
    same one; ``matches`` counts the distinct ids. Titles are compared verbatim, and a
    missing title, year or id matches nothing.
    """
    films = unmapped_listing_films(spark, tables_dir).select("tmdb_id").where(F.col("tmdb_id").isNotNull())
    start = F.substring("release_date", 1, 4)
    listed = listing_results(spark, tables_dir).select(
        "tmdb_id", "title", F.when(start.rlike("^[0-9]{4}$"), start.try_cast("int")).alias("year")).distinct()
    credited = parse_credit_lines(spark, tables_dir).select(
        "id", F.col("tituloPincipal").alias("title"), F.col("anoLancamento").alias("year")).where(
        F.col("id").isNotNull()).distinct().checkpoint()
    # Ids are counted per title and year first: films that share a common one then meet a single row.
    counted = credited.groupBy("title", "year").agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("_id"))
    wanted = listed.join(films, "tmdb_id", "left_semi").join(counted, ["title", "year"]).checkpoint()
    found = wanted.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("_names"), F.max("matches").alias("matches"), F.min("_id").alias("_id"))
    # Only a film listed under several known names needs the ids themselves, to count common ones once.
    several = (wanted.join(found.where("_names > 1").select("tmdb_id"), "tmdb_id", "left_semi").select("tmdb_id", "title", "year")
               .join(credited, ["title", "year"]).select("tmdb_id", "id").distinct()
               .groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("_id")))
    ids = found.where("_names = 1").select("tmdb_id", "matches", "_id").unionByName(several)
    return films.join(ids, "tmdb_id", "left").select(
        "tmdb_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("matches") == 1, F.col("_id")).alias("imdb_id"))
