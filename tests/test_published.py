"""What the publishing jobs leave on disk: layout, file counts and reruns."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from reelmart.plans import cast_star, collection, history, landing, published
from reelmart.plans.listings import RECORD_COLUMNS
from reelmart.sinks.raw_zone import land_raw
from reelmart.sinks.releases import current_release, publish_table, release


def files(path, ending=".parquet"):
    """Data files under ``path``, relative to it."""
    return sorted(os.path.relpath(os.path.join(folder, name), path)
                  for folder, _, names in os.walk(path) for name in names
                  if name.endswith(ending) and not name.startswith((".", "_")))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def published_at(spark, folder, job):
    """The current release of a job."""
    return current_release(spark, published.job_path(spark, folder, job))


@pytest.mark.parametrize("job", [
    published.trusted_credits, published.trusted_details, published.trusted_details_narrow, published.box_office_fact,
    published.ratings_director_dim, published.complete_fact, published.country_bridge, published.country_bridge_by_id,
    published.language_bridge, published.language_bridge_by_id, published.candidate_film_ids, published.response_quarantine,
    published.batch_file_quarantine, published.upsert_current_details, cast_star.credits_star, history.film_detail_history,
    collection.refresh_marts_from_credits])
def test_first_result_stays_readable_after_a_second_run(spark, odd, job):
    first = job(spark, odd)
    rows = first.count()
    second = job(spark, odd)
    assert rows > 0 and first.count() == rows and same_rows(first, second)


def test_a_release_counts_once_it_is_complete(spark, scratch):
    root = f"{scratch}/table"
    rows = lambda n: spark.range(n)
    first = publish_table(spark, rows(3), root)
    with pytest.raises(ZeroDivisionError), release(spark, root) as half:
        rows(9).write.parquet(f"{half}/table")
        with release(spark, root) as beside:  # another run at the same time
            rows(4).write.parquet(f"{beside}/table")
        assert current_release(spark, root) == beside != half
        raise ZeroDivisionError
    assert current_release(spark, root) == beside and first.count() == 3
    made = [beside]
    for n in range(3):
        with release(spark, root, keep=2) as path:
            rows(n).write.parquet(f"{path}/table")
        made.append(path)
    assert current_release(spark, root) == made[-1]
    assert [os.path.exists(p) for p in made] == [False, False, True, True] and os.path.exists(half)


@pytest.mark.parametrize("job, zone, date", [
    (published.land_credit_exports, "local/csv/movies", "run_date"),
    (published.land_series_export, "local/csv/series", "run_date"),
    (published.land_detail_responses, "omdb/json", "fetch_date")])
def test_landing_is_partitioned_and_keeps_other_dates(spark, odd, job, zone, date):
    path = os.path.join(published.job_path(spark, odd, "raw"), zone)
    first = job(spark, odd).count()
    days = {r[0] for r in spark.read.parquet(path).select(date).distinct().collect()}
    assert {name.split("/")[0] for name in files(path)} == {f"{date}={d}" for d in days}
    # A date that other runs landed, made up for the test.
    (spark.read.parquet(path).limit(2).withColumn(date, F.lit("2031-01-01"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path))
    assert job(spark, odd).count() == first
    assert spark.read.parquet(path).count() == first + 2


def test_trusted_tables_have_the_promised_files(spark, odd):
    for _ in range(2):
        trusted = published.trusted_details(spark, odd).count()
        published.trusted_credits(spark, odd)
        published.trusted_details_narrow(spark, odd)
    root = published_at(spark, odd, "trusted_details")
    assert len(files(os.path.join(root, "trusted"))) == 1 and trusted > 0
    assert spark.read.parquet(os.path.join(root, "unreadable")).count() > 0
    assert len(files(published_at(spark, odd, "trusted_credits"))) == 1
    assert len(files(published_at(spark, odd, "trusted_details_narrow"))) == 4


@pytest.mark.parametrize("star", ["box_office", "ratings", "complete"])
def test_stars_agree_with_their_published_dimension(spark, odd, star):
    fact = getattr(published, f"{star}_fact")(spark, odd)
    root = published_at(spark, odd, f"{star}_fact")
    dimension, table = (os.path.join(root, f"{star}_{t}") for t in ("director_dim", "fact"))
    assert fact.join(spark.read.parquet(dimension), "DirectorId", "left_anti").count() == 0
    assert os.path.getmtime(dimension + "/_SUCCESS") <= os.path.getmtime(table + "/_SUCCESS")
    # The other job of the star leaves these files alone.
    members = getattr(published, f"{star}_director_dim")(spark, odd)
    assert fact.count() > 0 and same_rows(members, spark.read.parquet(dimension))


@pytest.mark.parametrize("job", ["country_bridge", "country_bridge_by_id", "language_bridge", "language_bridge_by_id"])
def test_bridges_replace_the_published_table(spark, odd, job):
    first = getattr(published, job)(spark, odd).count()
    again = getattr(published, job)(spark, odd).count()
    assert first == again == spark.read.parquet(f"{published_at(spark, odd, job)}/table").count() > 0


def test_candidate_ids_are_listed_one_per_line(spark, odd):
    ids = {r.id for r in published.candidate_film_ids(spark, odd).collect()}
    path = published_at(spark, odd, "candidate_film_ids")
    lines = [line for name in files(path, ".txt") for line in open(os.path.join(path, name), newline="\n")]
    assert len(lines) == len(ids - {None}) and {line.removesuffix("\n") for line in lines} == ids - {None}


def test_collected_details_replace_only_their_date(spark, odd):
    root = published.job_path(spark, odd, "collect_details")
    published.collect_details(spark, odd, "2024-05-01")
    earlier = files(root, ".txt")
    rows = published.collect_details(spark, odd, "2024-05-02").count()
    published.collect_details(spark, odd, "2024-05-02")
    now = files(root, ".txt")
    assert set(earlier) <= set(now)
    sizes, fields = [], set()
    for name in now:
        if "2024-05-02" in name and os.path.getsize(os.path.join(root, name)):
            records = json.load(open(os.path.join(root, name)))
            sizes.append(len(records))
            fields |= {len(r) for r in records}
    assert sum(sizes) == rows and len(sizes) == -(-rows // 100) and max(sizes) <= 100
    assert fields == {10}  # nulls are written


def test_merging_the_same_answers_again_changes_nothing(spark, odd):
    first = published.upsert_current_details(spark, odd)
    assert same_rows(first, published.upsert_current_details(spark, odd)) and first.count() > 0


def test_quarantined_rows_are_kept_apart(spark, odd):
    for job, table, good in ((published.response_quarantine, "detail_responses", "valid"),
                             (published.batch_file_quarantine, "detail_batches", "readable")):
        bad = job(spark, odd).count()
        kept = spark.read.parquet(os.path.join(published_at(spark, odd, job.__name__), good)).count()
        assert bad + kept == spark.read.parquet(f"{odd}/{table}.parquet").count() and bad > 0 and kept > 0


@pytest.mark.parametrize("job, genres", [(published.enrich_genre_listing, {14, 878}),
                                         (published.enrich_listing_six_pages, {14})])
def test_listing_files_hold_each_genre_and_date(spark, odd, job, genres):
    rows = job(spark, odd, "2024-05-01")
    root = published.job_path(spark, odd, job.__name__)
    found = {}
    for name in files(root, ".txt"):
        genre, date = name.split("/")[:2]
        records = json.load(open(os.path.join(root, name)))
        assert date == "run_date=2024-05-01" and len(records) <= 100
        assert {r["genre"] for r in records} == {int(genre.split("=")[1])}
        assert all(set(r) == set(RECORD_COLUMNS) for r in records)
        found[genre] = found.get(genre, 0) + len(records)
    assert sum(found.values()) == rows.count() and {int(g.split("=")[1]) for g in found} == genres


def test_raw_files_lie_at_their_own_paths(spark, scratch):
    lines = spark.createDataFrame(  # file names and lines made up for the test
        [("a+b 50%.csv", 2, "x\r", "2024-02-03 23:59:59"), ("a+b 50%.csv", 1, "id|é", "2024-02-03 00:00:00"),
         ("a+b 50%.csv", 3, "", "2024-02-04 00:00:00"), ("c.csv", 1, "y", "2024-02-04 10:00:00")],
        "file_name string, line_no long, line string, landed_at string").withColumn("landed_at", F.to_timestamp("landed_at"))
    record = {c: F.lit(None).cast("string") for c in RECORD_COLUMNS}
    listed = lambda n: spark.range(n).select(F.col("id").alias("page"), F.lit(0).alias("position"), *[
        v.alias(c) for c, v in record.items() if c != "genre"], F.lit(14).alias("genre"))
    for records in (250, 120, 120):
        landing.write_export_files(lines, scratch, "Movies")
        landing.write_listing_files(listed(records), scratch, 14, "2024-12-31")
        landing.write_listing_files(listed(records), scratch, 878, "2024-12-31")
    csv, batches = f"{scratch}/Raw/Local/CSV/Movies", f"{scratch}/Raw/TMDB/JSON/14/2024_12_31"
    assert open(f"{csv}/2024/02/03/a+b 50%.csv", "rb").read() == "id|é\nx\r\n".encode()
    assert files(batches, "") == ["batch_1.json", "batch_2.json"] and not files(f"{scratch}/Raw/TMDB/JSON/878", "")
    assert json.load(open(f"{batches}/batch_2.json"))[0] == {c: 14 if c == "genre" else None for c in RECORD_COLUMNS}
    counts = {r.path: r.records for r in landing.raw_file_counts(spark, scratch).collect()}
    assert counts == {"Raw/Local/CSV/Movies/2024/02/03/a+b 50%.csv": 2, "Raw/Local/CSV/Movies/2024/02/04/a+b 50%.csv": 1,
                      "Raw/Local/CSV/Movies/2024/02/04/c.csv": 1, "Raw/TMDB/JSON/14/2024_12_31/batch_1.json": 100,
                      "Raw/TMDB/JSON/14/2024_12_31/batch_2.json": 20}


def test_landing_writes_few_files_for_a_date(spark, scratch):
    rows = spark.range(0, 4000, 1, 40).withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")))
    path = land_raw(rows, scratch, "local", "csv", None, "day")
    assert len(files(path)) == 3 and spark.read.parquet(path).count() == 4000
