"""Reports that bring films from all sources together: one catalogue of titles, ids that
name the same film, a cube for dashboards, and who keeps working with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import digits_to_integer
from reelmart.functions.text import split_list, strip_whitespace
from reelmart.operators.cleaning import coerce_columns, has_token
from reelmart.operators.components import connected_components
from reelmart.plans.credits import credit_lines, parse_credit_lines, split_lines_frame
from reelmart.plans.listings import crosswalk_frame, id_crosswalk, listing_pages, resolved_rows_frame
from reelmart.plans.published import job_path
from reelmart.plans.responses import current_details_frame, detail_responses, latest_valid_responses
from reelmart.plans.schemas import (
    CANDIDATE_GENRES, CREDIT_TYPING, DETAIL_SENTINEL, GENRE_SEPARATOR, LIST_SEPARATOR, SERIES_COLUMNS,
)
from reelmart.sinks.releases import publish_table
from reelmart.sources.tables import read_table

#: Sources of the title catalogue, best first.
SOURCES = ["details", "films", "series", "listing"]


def _title_rows(rows: DataFrame, source: str, number: Column, title: str, year: str | Column, runtime: str | Column) -> DataFrame:
    year, runtime = (F.col(c) if isinstance(c, str) else c for c in (year, runtime))
    return rows.select(F.lit(SOURCES.index(source)).alias("source"), number.alias("number"),
                       F.nullif(F.nullif(F.col(title), F.lit("")), F.lit("\\N")).alias("title"),
                       year.cast("int").alias("year"), runtime.cast("int").alias("runtime")).where("number is not null")


def title_catalogue_frame(rows: DataFrame) -> DataFrame:
    """One row per ``number``: its ``sources`` and the best known ``title``, ``year`` and ``runtime``.

    ``rows`` have a ``source`` number, lower for better ones. Each value comes from the best
    source that has any; of several there, the most frequent, then the smallest counts."""
    fields = ["title", "year", "runtime"]
    value = lambda name: F.struct(F.lit(name).alias("field"), (F.col(name) if name == "title" else F.lit(None).cast("string")).alias("words"),
                                  (F.lit(None).cast("int") if name == "title" else F.col(name)).alias("amount"))
    known = rows.select("number", "source", F.inline(F.array(*map(value, fields)))).where("words is not null or amount is not null")
    counted = known.groupBy("number", "source", "field", "words", "amount").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct("source", -F.col("rows"), "words", "amount")
    best = counted.groupBy("number").agg(*[F.min(F.when(F.col("field") == f, order)).alias(f) for f in fields])
    names = F.array(*map(F.lit, SOURCES))
    found = rows.groupBy("number").agg(F.sort_array(F.collect_set("source")).alias("found"))
    return found.join(best, "number", "left").select(
        "number", F.transform("found", lambda i: F.get(names, i)).alias("sources"),
        F.col("title.words").alias("title"), F.col("year.amount").alias("year"), F.col("runtime.amount").alias("runtime"))


def unify_title_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one catalogue of all titles in details, film and series exports and listings, and return it."""
    of = lambda column: digits_to_integer(column, "int")
    series = coerce_columns(split_lines_frame(read_table(spark, tables_dir, "series_lines"), keep=[], columns=SERIES_COLUMNS), CREDIT_TYPING)
    listed = resolved_rows_frame(listing_pages(spark, tables_dir), id_crosswalk(spark, tables_dir))
    start = F.substring("release_date", 1, 4)
    exported = ["tituloPincipal", "anoLancamento", "tempoMinutos"]
    rows = (_title_rows(current_details_frame(detail_responses(spark, tables_dir)), "details", F.col("imdbID"), "Title", "Year", "Runtime")
            .unionByName(_title_rows(parse_credit_lines(spark, tables_dir), "films", of("id"), *exported))
            .unionByName(_title_rows(series, "series", of("id"), *exported))
            .unionByName(_title_rows(listed, "listing", of("imdb_id"), "title",
                                     F.when(start.rlike("^[0-9]{4}$"), start.try_cast("int")), F.lit(None))))
    # Pinned, so that every export is parsed once.
    return publish_table(spark, title_catalogue_frame(rows.checkpoint()), job_path(spark, tables_dir, "unify_title_catalogue"))


def merge_linked_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and listing ids that name the same film, by redirected lookups and the crosswalk.

    Links may form chains of any length; the smallest title id of a film stands for it."""
    node = lambda source, name: F.struct(F.lit(source).alias("source"), F.col(name).cast("string").alias("id"))
    names_film = lambda c: F.col(c).isNotNull() & (strip_whitespace(c) != "") & (F.col(c) != DETAIL_SENTINEL)
    lookups = (latest_valid_responses(spark, tables_dir).where(names_film("request_key") & names_film("imdbID"))
               .select(node("title", "request_key").alias("a"), node("title", "imdbID").alias("b")))
    mapped = (crosswalk_frame(id_crosswalk(spark, tables_dir)).where(names_film("imdb_id") & F.col("tmdb_id").isNotNull())
              .select(node("listing", "tmdb_id").alias("a"), node("title", "imdb_id").alias("b")))
    links = lookups.unionByName(mapped).distinct().checkpoint()
    ids = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rooted = ids.join(connected_components(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    films = rooted.groupBy("root").agg(F.min(F.when(F.col("node.source") == "title", F.col("node.id"))).alias("film_id"),
                                       F.count(F.lit(1)).alias("ids"))
    return rooted.join(films, "root").select("node.source", "node.id", "film_id", "ids")


def film_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, box office and mean rating per genre, decade and country, with subtotals at every level.

    A film takes part once in each combination of its own values and "all" (null), so it
    never counts twice in a total."""
    credited = split_lines_frame(credit_lines(spark, tables_dir), keep=[]).select(
        digits_to_integer("id", "int").alias("imdbID"),
        *[has_token("genero", [g], GENRE_SEPARATOR).alias(g) for g in CANDIDATE_GENRES])
    tagged = credited.groupBy("imdbID").agg(F.array_compact(F.array(
        *[F.when(F.max(F.col(f"`{g}`")), F.lit(g)) for g in CANDIDATE_GENRES])).alias("genres")).where(F.size("genres") > 0)
    films = (current_details_frame(detail_responses(spark, tables_dir))
             .where("Year is not null and Country is not null").join(tagged, "imdbID"))
    every = lambda values: F.explode(F.concat(values, F.array(F.lit(None))))
    cells = (films.withColumn("genre", every(F.col("genres")))
             .withColumn("decade", every(F.array((F.floor(F.col("Year") / 10) * 10).cast("int"))))
             .withColumn("country_name", every(F.array_distinct(split_list("Country", LIST_SEPARATOR)))))
    return cells.groupBy("genre", "decade", F.col("country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("BoxOffice").cast("bigint").alias("total_box_office"),
        F.avg(F.col("imdbRating").cast("double")).alias("mean_rating"))


def director_artist_partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists and directors who share two or more films, when, and what those earned."""
    films = current_details_frame(detail_responses(spark, tables_dir)).select(
        "imdbID", "Year", "BoxOffice", F.explode(F.array_distinct(split_list("Director", LIST_SEPARATOR))).alias("director")).where("director <> ''")
    cast = parse_credit_lines(spark, tables_dir).select(digits_to_integer("id", "int").alias("imdbID"), F.col("nomeArtista").alias("artist"))
    cast = cast.where((F.col("artist") != "\\N") & F.col("imdbID").isNotNull()).distinct()
    return films.join(cast, "imdbID").groupBy("director", "artist").agg(
        F.count(F.lit(1)).alias("films"), F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        F.sum("BoxOffice").cast("bigint").alias("total_box_office")).where("films >= 2")
