"""Jobs over small made-up tables whose answers are written out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from reelmart.plans import cast_star, collection, crosscheck, credits, details, history, listings, responses

SCHEMAS = {
    "detail_responses": "response_id string, request_key string, fetched_at timestamp, body string",
    "key_lines": "list_name string, line_no int, line string",
    "credit_lines": "file_name string, line_no int, landed_at timestamp, line string",
    "listing_pages": "page_id string, genre_id int, page int, fetched_at timestamp, body string",
    "id_crosswalk": "tmdb_id bigint, fetched_at timestamp, body string",
    "detail_batches": "file_path string, landed_at timestamp, content string",
}


@pytest.fixture()
def land(spark, scratch):
    """Write tables from rows and return their folder."""
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def day(n, hour=12):
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


def answer(film="tt0000001", response="True", **values):
    return json.dumps({"Response": response, "imdbID": film, **values})


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_history_starts_a_version_at_every_change(spark, land):
    root = land(detail_responses=[
        ("a", "k", day(1), answer(Title="One", imdbVotes="10")),
        ("c", "k", day(3), answer(Title="One", imdbVotes="20")),
        ("b", "k", day(2), answer(Title="One", imdbVotes="10")),  # landed late
        ("d", "k", day(4), answer(Title="One", imdbVotes="10")),  # old values return
        ("f", "k", day(4), answer(Title="One", imdbVotes="N/A")),  # same time, larger id
        ("g", "k", day(5), answer(Title="One")),  # null again: no change
        ("h", "k", day(6), answer(Title="Two", response="False")),
        ("i", "k", day(1), answer("tt0000002", Title="One", imdbVotes="N/A")),
        ("j", "k", day(1), answer("N/A", Title="Lost"))])
    found = history.film_detail_history(spark, root)
    found = found.select("imdbID", "version", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "responses", "imdbVotes")
    assert rows(found, "imdbID", "version") == [
        (1, 1, 1, 3, 2, 10), (1, 2, 3, 4, 1, 20), (1, 3, 4, 4, 1, 10), (1, 4, 4, None, 2, None), (2, 1, 1, None, 1, None)]


def test_history_of_no_answers_is_empty(spark, land):
    assert history.film_detail_history(spark, land(detail_responses=[])).count() == 0


def test_each_run_date_is_collected_from_its_own_answers(spark, land):
    keys = [("l", n, f" k{n}") for n in range(1, 103)] + [("m", 1, "k1"), ("m", 2, "")]
    first = [(f"r{n}", f"k{n}", day(1), answer()) for n in range(1, 103)]
    root = land(key_lines=keys, detail_responses=first + [
        ("x", "k1", day(2, 0), answer()), ("y", "k1", day(2, 23), answer()), ("z", "k2", day(2), "junk"),
        ("w", "other", day(3), answer())])
    d = dt.date
    assert rows(collection.collect_details_by_run_date(spark, root), "run_date") == [
        (d(2024, 1, 1), 103, 2), (d(2024, 1, 2), 2, 1)]
    land(detail_responses=first[:3])
    assert rows(collection.collect_details_by_run_date(spark, root), "run_date") == [(d(2024, 1, 1), 4, 1)]


def credit(film, title, year, genre="Fantasy", artist="Ann", role="Queen"):
    return "|".join([film, title, title, year, "90", genre, "7.5", "12", "actress", role, artist, "1970", "\\N", "actress", "tt1"])


def landed(*lines):
    return [("c.csv", n, day(1), line) for n, line in enumerate(("|".join(credits.CREDIT_COLUMNS), *lines), 1)]


def test_cast_star_joins_back_to_trusted_credits(spark, land):
    root = land(credit_lines=landed(
        credit("tt2", "B", "2001"), credit("tt2", "B", "2001"), credit("tt2", "B", "2001", role=""),
        credit("tt1", "Z", "\\N", artist="Žan"), credit("", "A", "1999", artist=""), credit("tt3", "C", "2001", "Drama")))
    fact = cast_star.credits_star(spark, root)
    assert rows(fact, "FilmId", "personagem") == [(0, 0, "Queen"), (1, 2, "Queen"), (2, 1, None), (2, 1, "Queen")]


@pytest.mark.parametrize("alike", [False, True])
def test_cast_fact_is_joined_without_the_texts_unless_hashes_are_shared(spark, land, monkeypatch, alike):
    # Two films that differ in which title is missing, a repeated line and an artist without a name.
    lines = [f"tt1|{a}|{b}|2001|90|Fantasy|7.5|12|actress|Queen|{who}|1970||actress|tt1"
             for a, b, who in [("A", "", "Ann"), ("", "A", "Ann"), ("", "A", ""), ("A", "", "Ann"), ("", "", "Bea")]]
    root = land(credit_lines=landed(*lines))
    if alike:
        monkeypatch.setattr(cast_star, "member_hash", lambda columns: F.length(F.concat_ws("", *columns)).cast("bigint"))
    paths = cast_star.publish_cast_star(spark, credits.trusted_credits(spark, root), f"{root}/star")
    assert rows(spark.read.parquet(paths["cast_fact"]), "FilmId", "ArtistId") == [
        (0, 2, "Queen"), (1, 0, "Queen"), (1, 1, "Queen"), (2, 1, "Queen")]
    dimensions = {name: spark.read.parquet(paths[name]).hint("merge") for name in cast_star.DIMENSIONS}
    plan = cast_star.cast_fact(credits.trusted_credits(spark, root).checkpoint(), dimensions)._jdf.queryExecution().executedPlan()
    joined = [line for line in plan.toString().splitlines() if "SortMergeJoin" in line]
    assert len(joined) == 2 and any("tituloPincipal" in line for line in joined) == alike


def test_unmapped_films_get_only_certain_ids(spark, land):
    films = [(1, "Sure", "2001-05-01"), (2, "Twice", "2001"), (3, "Sure", "1999-01-01"), (4, "Mapped", "2001"),
             (5, None, "2001"), (6, "Sure", "200"), (7, "sure", "2001")]
    page = json.dumps({"results": [{"id": i, "title": t, "release_date": r} for i, t, r in films]})
    root = land(listing_pages=[("p", 14, 1, day(1), page)],
                id_crosswalk=[(4, day(1), '{"imdb_id": "tt9"}'), (1, day(1), '{"imdb_id": ""}')],
                credit_lines=landed(credit("tt1", "Sure", "2001"), credit("tt1", "Sure", "2001", "Drama"),
                                    credit("tt2", "Twice", "2001"), credit("tt3", "Twice", "2001"),
                                    credit("", "Sure", "1999")))
    assert rows(crosscheck.recover_unmapped_listing_ids(spark, root), "tmdb_id") == [
        (1, 1, "tt1"), (2, 2, None), (3, 0, None), (5, 0, None), (6, 0, None), (7, 0, None)]
    assert rows(listings.unmapped_listing_films(spark, root), "tmdb_id") == [
        (1, 1, True), (2, 1, False), (3, 1, False), (5, 1, False), (6, 1, False), (7, 1, False)]
    assert rows(credits.credits_per_film(spark, root).where("id = 'tt1'"), "id") == [("tt1", 1, 1, 1)]


def test_marts_from_credits_tell_what_became_of_each_film(spark, land):
    full = dict(Title="T", Year="2001", Runtime="90 min", Director="D", Country="A, B", BoxOffice="$5", Language="X")
    root = land(credit_lines=landed(credit("tt1", "A", "1"), credit(" tt2", "B", "1"), credit("tt3", "C", "1"),
                                    credit("tt4", "D", "1", "Drama"), credit("", "E", "1")),
                detail_responses=[("a", "tt1", day(1), answer("tt0000007", **full)),
                                  ("b", "tt2", day(1), answer(Title="N/A", Country="A")), ("c", "tt3", day(1), None)])
    assert rows(collection.refresh_marts_from_credits(spark, root), "id") == [
        (" tt2", True, 1, False, False, 0, 0), ("tt1", True, 7, True, False, 2, 1), ("tt3", False, None, False, False, 0, 0)]


def test_snapshots_conflict_in_the_named_columns(spark, land):
    records = [{"imdbID": "1", "Title": "A", "imdbVotes": "5"}, {"imdbID": "1", "Title": "A", "imdbVotes": "6", "Year": "2001"},
               {"imdbID": "1", "Title": "A", "imdbVotes": "5"}, {"imdbID": "2", "Title": "A"}]
    root = land(detail_batches=[("f", day(1), json.dumps(records))])
    assert rows(details.detail_snapshot_conflicts(spark, root), "imdbID") == [(1, 2, 5, 6, ["Year", "imdbVotes"])]


def test_missing_keys_and_refetched_votes(spark, land):
    root = land(key_lines=[("l", 1, "a"), ("l", 2, "b "), ("l", 3, "b"), ("l", 4, " ")], detail_responses=[
        ("1", "a", day(1), answer(imdbVotes="1,000")), ("2", "a", day(3), answer(imdbVotes="N/A")),
        ("3", "a", day(2), answer(imdbVotes="7")), ("4", "b", day(1), answer(response="False"))])
    assert rows(responses.missing_detail_keys(spark, root), "key") == [("b", 2)]
    changes = responses.lookup_refetch_changes(spark, root)
    assert rows(changes.select("request_key", "fetches", "first_votes", "last_votes"), "request_key") == [("a", 3, 1000, None)]


def test_names_of_batches_and_dates(spark):
    from reelmart.functions.dates import format_run_date
    from reelmart.functions.text import batch_file_name
    row = spark.range(1).select(batch_file_name(F.lit(7)), format_run_date(F.lit(dt.date(2024, 5, 1))),
                                format_run_date(F.lit(dt.date(2024, 5, 1)), "yyyy_MM_dd")).first()
    assert tuple(row) == ("batch_7.json", "2024/05/01", "2024_05_01")
