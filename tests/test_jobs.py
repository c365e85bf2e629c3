"""Jobs that write: round trips, reruns and restarts after a stop."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from reelmart.plans import keys, landing, listings, refresh
from reelmart.plans.credits import publish_candidate_ids, trusted_credits
from reelmart.plans.details import publish_trusted_details, trusted_details
from reelmart.plans.responses import current_details_frame, detail_responses, merge_current_details
from reelmart.streaming import credits as s_credits
from reelmart.streaming import responses as s_responses


def parquet_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_refresh_restarts_to_the_same_tables(spark, odd, scratch):
    full = refresh.run_refresh(spark, odd, os.path.join(scratch, "full"))
    stopped_root = os.path.join(scratch, "stopped")
    partial = refresh.run_refresh(spark, odd, stopped_root, stop_after="box_office")
    assert "ratings_fact" not in partial
    resumed = refresh.run_refresh(spark, odd, stopped_root)
    assert resumed == full
    again = refresh.run_refresh(spark, odd, stopped_root)
    assert again == full
    tables = os.path.join(stopped_root, "tables")
    fact = spark.read.parquet(os.path.join(tables, "box_office_fact"))
    dim = spark.read.parquet(os.path.join(tables, "box_office_director_dim"))
    assert fact.join(dim, "DirectorId", "left_anti").count() == 0
    assert len(parquet_files(os.path.join(tables, "trusted_details"))) == 1
    assert full["trusted_details"] == trusted_details(spark, odd).count()
    assert full["trusted_credits"] == trusted_credits(spark, odd).count()


def test_trusted_details_single_file_and_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "trusted")
    result = publish_trusted_details(spark, sf001, out, os.path.join(scratch, "quarantine"))
    assert len(parquet_files(out)) == 1
    assert result["trusted_rows"] == trusted_details(spark, sf001).count()
    assert result["quarantined_files"] >= 1


def test_collect_details_resumes_without_gaps_or_repeats(spark, odd, scratch):
    expected = keys.collect_details(spark, odd)
    root = os.path.join(scratch, "collect")
    keys.collect_details_resumable(spark, odd, root, slice_size=150, slices_per_wave=2, stop_after_waves=1)
    resumed = keys.collect_details_resumable(spark, odd, root, slice_size=150, slices_per_wave=2)
    assert resumed.count() == expected.count()
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0


def test_a_finished_slice_is_never_collected_again(spark, odd, scratch):
    root = os.path.join(scratch, "collect")
    state = lambda: {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                     for folder, _, names in os.walk(root) for name in names if "slice=" in os.path.join(folder, name)}
    seen = {}
    for slices in (1, 2, None):
        found = keys.collect_details_resumable(spark, odd, root, slice_size=100, slices_per_wave=3, stop_after_slices=slices)
        now = state()
        assert seen.items() < now.items()  # more files, and those before unchanged
        seen = now
    expected = keys.collect_details(spark, odd)
    assert found.exceptAll(expected).count() == 0 == expected.exceptAll(found).count()
    keys.collect_details_resumable(spark, odd, root, slice_size=100)
    assert state() == seen


def test_more_slices_take_no_more_jobs(spark, scratch):
    """Answers made up for the test: every second key has one."""
    spark.createDataFrame([("keys.txt", n, f"tt{n}") for n in range(1, 601)], "list_name string, line_no long, line string"
                          ).write.parquet(os.path.join(scratch, "key_lines.parquet"))
    spark.range(2, 601, 2).selectExpr(
        "id AS response_id", "concat('tt', id) AS request_key", "timestamp_seconds(id) AS fetched_at",
        """concat('{"Title": "Film ', id, '", "imdbID": "tt', id, '", "Response": "True"}') AS body"""
    ).write.parquet(os.path.join(scratch, "detail_responses.parquet"))
    jobs = {}
    for size in (100, 20):
        spark.sparkContext.setJobGroup(f"slices of {size} in {scratch}", "")
        found = keys.collect_details_resumable(spark, scratch, os.path.join(scratch, str(size)), slice_size=size)
        jobs[size] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"slices of {size} in {scratch}"))
        assert [(r.seq, r.position) for r in found.orderBy("seq").collect()] == [(n, 2 * n + 1) for n in range(300)]
        assert len(os.listdir(os.path.join(scratch, str(size), "progress"))) >= 600 // size
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # 24 slices more: a few waves of two writes, not two writes for every slice.
    assert 0 < jobs[20] < jobs[100] + 24 * 2


def test_collect_details_writes_batch_files(spark, odd, scratch):
    result = keys.run_collect_details(spark, odd, scratch, "2024-05-01")
    assert result["succeeded"] == keys.collect_details(spark, odd).count()
    batches = [d for d in os.listdir(result["path"]) if d.startswith("batch=")]
    sizes = []
    for d in batches:
        folder = os.path.join(result["path"], d)
        texts = [open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part-")]
        assert len([t for t in texts if t.strip()]) == 1
        records = json.loads(texts[0]) if texts[0].strip() else json.loads([t for t in texts if t.strip()][0])
        assert all(set(r) >= {"Title", "imdbID"} for r in records)
        sizes.append(len(records))
    assert max(sizes) <= 100 and sum(sizes) == result["succeeded"]


def test_landing_replaces_only_its_own_dates(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "credit_lines.parquet"))
    path = landing.write_export_lines(lines, scratch, "movies")
    first = spark.read.parquet(path).count()
    landing.write_export_lines(lines, scratch, "movies")
    assert spark.read.parquet(path).count() == first == lines.count()
    other = lines.limit(3).withColumn("landed_at", F.to_timestamp(F.lit("2030-01-02 00:00:00")))
    landing.write_export_lines(other, scratch, "movies")
    assert spark.read.parquet(path).count() == first + 3


def test_candidate_key_list_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "ids")
    n = publish_candidate_ids(spark, sf001, out)
    assert n == spark.read.text(out).distinct().count()


def test_genre_listing_files(spark, odd, scratch):
    counts = listings.run_genre_listing(spark, odd, scratch, "2024-05-01")
    records = listings.enrich_genre_listing(spark, odd)
    for genre, n in counts.items():
        assert n == records.where(F.col("genre") == genre).count()


def test_current_details_merge_is_idempotent(spark, odd, scratch):
    updates = current_details_frame(detail_responses(spark, odd))
    table = os.path.join(scratch, "current")
    merge_current_details(spark, updates, table)
    second = merge_current_details(spark, updates, table)
    merged = spark.read.parquet(second)
    assert merged.count() == updates.count() and merged.exceptAll(updates).count() == 0


def test_streams_restart_without_duplicates(spark, odd, scratch):
    first = s_credits.stream_trusted_credits(spark, odd, scratch).count()
    again = s_credits.stream_trusted_credits(spark, odd, scratch).count()
    assert first == again == trusted_credits(spark, odd).count()
    ids = os.path.join(scratch, "ids")
    a = s_credits.stream_candidate_ids(spark, odd, ids).count()
    b = s_credits.stream_candidate_ids(spark, odd, ids).count()
    assert a == b
    outcomes = os.path.join(scratch, "outcomes")
    x = s_responses.stream_lookup_outcomes(spark, odd, outcomes).agg(F.sum("responses")).first()[0]
    y = s_responses.stream_lookup_outcomes(spark, odd, outcomes).agg(F.sum("responses")).first()[0]
    assert x == y == spark.read.parquet(os.path.join(odd, "detail_responses.parquet")).count()


def test_resumable_collection_writes_batch_files_per_slice(spark, odd, scratch):
    root = os.path.join(scratch, "collect")
    result = keys.collect_details_resumable(spark, odd, root, slice_size=150, slices_per_wave=2)
    files = spark.read.text(os.path.join(root, "batch_files"))
    total = files.select(F.sum(F.json_array_length("value"))).first()[0]
    assert total == result.count()
    per_slice = {r["slice"] for r in files.select("slice").distinct().collect()}
    assert per_slice == {r["slice"] for r in spark.read.parquet(os.path.join(root, "records")).select("slice").distinct().collect()}


def test_command_line_lists_every_job(capsys):
    from reelmart.__main__ import main
    from reelmart.plans.catalog import JOBS
    assert main(["list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert listed == set(JOBS)


def test_written_file_counts(spark, sf001, scratch):
    from reelmart.plans.credits import publish_trusted_credits
    from reelmart.plans.details import publish_trusted_details_narrow, trusted_details_narrow
    narrow = os.path.join(scratch, "narrow")
    assert publish_trusted_details_narrow(spark, sf001, narrow) == trusted_details_narrow(spark, sf001).count()
    assert len(parquet_files(narrow)) == 4
    credits_path = os.path.join(scratch, "credits")
    n = publish_trusted_credits(spark, sf001, credits_path)
    assert len(parquet_files(credits_path)) == 1 and n == trusted_credits(spark, sf001).count()
    assert publish_trusted_credits(spark, sf001, credits_path) == n


def test_single_file_reads_sorted_columns_not_rows(spark, scratch):
    """Rows as in a credits table, made up for the test: many artists share a film's values."""
    from reelmart.sinks.parquet import write_n_files, write_single_file
    rows = spark.range(20000).selectExpr("sha2(string(id % 400), 512) AS film", "id % 7 AS part", "if(id % 5 = 0, null, id) AS votes")
    for name, write in (("one", write_single_file), ("n", lambda df, path: write_n_files(df, path, 1))):
        path = os.path.join(scratch, name, "table")
        for _ in range(2):
            write(rows, path)
        [file] = parquet_files(path)
        films = [r.film for r in spark.read.parquet(path).select("film").collect()]
        assert sum(a != b for a, b in zip(films, films[1:])) < 1000  # 400 films, some of them in two parts
        found = spark.read.parquet(path)
        assert found.exceptAll(rows).count() == 0 == rows.exceptAll(found).count()
        assert os.listdir(os.path.join(scratch, name)) == ["table"]
        write(rows.limit(0), path)
        assert spark.read.parquet(path).columns == rows.columns and spark.read.parquet(path).count() == 0


def test_quarantines_set_files_and_answers_apart(spark, odd, scratch):
    from reelmart.plans.details import batch_file_quarantine, publish_batch_file_quarantine
    from reelmart.plans.responses import publish_response_quarantine, response_quarantine
    files = publish_batch_file_quarantine(spark, odd, os.path.join(scratch, "ok"), os.path.join(scratch, "bad"))
    assert files["quarantined"] == batch_file_quarantine(spark, odd).count()
    total = spark.read.parquet(os.path.join(odd, "detail_batches.parquet")).count()
    assert files["readable"] + files["quarantined"] == total
    answers = publish_response_quarantine(spark, odd, os.path.join(scratch, "valid"), os.path.join(scratch, "q"))
    assert answers["quarantined"] == response_quarantine(spark, odd).count()
    assert answers["valid"] + answers["quarantined"] == spark.read.parquet(
        os.path.join(odd, "detail_responses.parquet")).count()


def test_bridges_are_replaced(spark, odd, scratch):
    from reelmart.plans.marts import country_bridge, publish_bridges
    first = publish_bridges(spark, odd, scratch)
    again = publish_bridges(spark, odd, scratch)
    assert first == again and first["country_bridge"] == country_bridge(spark, odd).count()


def test_publish_complete_star_and_inspect_it(spark, odd, scratch):
    from reelmart.plans.marts import complete_fact, publish_star
    from reelmart.plans.profiles import profile_parquet
    paths = publish_star(spark, trusted_details(spark, odd), "complete", scratch)
    fact, dim = spark.read.parquet(paths["fact"]), spark.read.parquet(paths["dimension"])
    assert fact.count() == complete_fact(spark, odd).count()
    assert fact.join(dim, "DirectorId", "left_anti").count() == 0
    inspected = profile_parquet(spark, paths["fact"], preview_rows=5)
    info = {r.column_name: r for r in inspected["column_info"].collect()}
    assert info["DirectorId"].data_type == "bigint" and info["Title"].rows == fact.count()
    assert inspected["preview"].count() == 5
    assert {r.column_name for r in inspected["numeric_profile"].collect()} >= {"Year", "BoxOffice", "DirectorId"}


def test_command_line_runs_a_job(spark, odd, scratch):
    from reelmart.__main__ import main
    out = os.path.join(scratch, "out")
    assert main(["run", "box_office_by_country", "--tables", odd, "--output", out, "--local", scratch]) == 0
    from reelmart.plans.marts import box_office_by_country
    assert spark.read.parquet(out).count() == box_office_by_country(spark, odd).count()


def test_response_landing_is_idempotent_by_fetch_date(spark, odd, scratch):
    path = landing.run_land_detail_responses(spark, odd, scratch)
    first = spark.read.parquet(path)
    n = first.count()
    assert n == spark.read.parquet(os.path.join(odd, "detail_responses.parquet")).count()
    landing.run_land_detail_responses(spark, odd, scratch)
    again = spark.read.parquet(path)
    assert again.count() == n and again.select("response_id").distinct().count() == n
    dates = {r[0] for r in again.select("fetch_date").distinct().collect()}
    late = again.where(F.col("fetch_date") != F.to_date("fetched_at")).count()
    assert late == 0 and len(dates) > 1


def test_stream_picks_up_a_later_file(spark, odd, scratch):
    # Land the credits lines as a folder table in two parts, the second later.
    tables = os.path.join(scratch, "landed")
    table = os.path.join(tables, "credit_lines.parquet")
    lines = spark.read.parquet(os.path.join(odd, "credit_lines.parquet"))
    first = lines.where("line_no <= 8000")
    second = lines.where("line_no > 8000 OR line_no = 1")
    first.coalesce(1).write.mode("overwrite").parquet(table)
    root = os.path.join(scratch, "stream")
    early = s_credits.stream_trusted_credits(spark, tables, root)
    early_rows = early.count()
    second.coalesce(1).write.mode("append").parquet(table)
    late = s_credits.stream_trusted_credits(spark, tables, root)
    expected = trusted_credits(spark, tables)
    assert late.count() > early_rows
    assert late.count() == expected.count()
    assert late.exceptAll(expected).count() == 0 and expected.exceptAll(late).count() == 0


def test_a_batch_touches_only_the_parts_of_its_rows(spark, scratch):
    from reelmart.streaming import common
    schema, expected = "k int, t int, v string", {}
    for batch in range(12):
        rows = [(k, batch - 5 * (k == 3), f"{k} {batch}") for k in (batch, 3, 100)]
        common.merge_latest(spark, spark.createDataFrame(rows, schema), f"{scratch}/merged", batch, ["k"], ["t"])
        for k, t, v in rows:
            expected[k] = max(expected.get(k, (t, v)), (t, v), key=lambda x: x[0])
        written = [d for d in os.listdir(f"{scratch}/merged/v={batch}") if d.startswith("part=")]
        assert 1 <= len(written) <= 3 and sum(len(parquet_files(f"{scratch}/merged/v={batch}/{d}")) for d in written) <= 3
    # Replaying the last batch, and one without rows, change nothing.
    common.merge_latest(spark, spark.createDataFrame(rows, schema), f"{scratch}/merged", 11, ["k"], ["t"])
    common.merge_latest(spark, spark.createDataFrame([], schema), f"{scratch}/merged", 12, ["k"], ["t"])
    found = common.read_latest(spark, f"{scratch}/merged", schema)
    assert {r.k: (r.t, r.v) for r in found.collect()} == expected and found.count() == len(expected)

    columns = ["k", "v"]
    for batch, ks in enumerate([[1, 2, None], [2, 3, 3], [], [None, 1]]):
        new = spark.createDataFrame([(k, "x") for k in ks], "k int, v string")
        common.append_new_distinct(spark, new, f"{scratch}/distinct", batch, columns, "k int, v string")
    one = common.read_batches(spark, f"{scratch}/distinct", "k int, v string", parts=[0])
    assert one.count() < 4 == common.read_batches(spark, f"{scratch}/distinct", "k int, v string").count()


def test_the_first_batch_of_a_table_is_not_compared(spark, scratch):
    from reelmart.streaming import common
    columns, schema = ["k", "x", "v"], "k int, x double, v string"
    rows = [(k % 40 or None, -0.0 if k % 3 else 0.0, None if k % 7 else "") for k in range(400)]
    batch = spark.createDataFrame(rows + [(None, None, None)] * 50, schema)
    spark.sparkContext.setJobGroup(scratch, "first batch")
    common.append_new_distinct(spark, batch, f"{scratch}/rows", 0, columns, schema)
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds}
    assert sum(tracker.getStageInfo(s).numCompletedTasks > 0 for s in stages) == 3  # deduplicated, dealt out, written
    parts = [d for d in os.listdir(f"{scratch}/rows/batch=000000000000") if d.startswith("part=")]
    assert all(len(parquet_files(f"{scratch}/rows/batch=000000000000/{d}")) == 1 for d in parts) and len(parts) > 4
    found = [tuple(r) for r in common.read_batches(spark, f"{scratch}/rows", schema).collect()]
    assert len(found) == len(set(found)) and set(found) == {*rows, (None, None, None)}


def test_director_ids_stay_as_answers_stream_in(spark, odd, scratch):
    # Answers land in four files, one after the other; a second stream reads them all at once.
    answers = spark.read.parquet(os.path.join(odd, "detail_responses.parquet"))
    edges = answers.approxQuantile("response_id", [0.0, 0.3, 0.5, 0.8], 0.0) + [float("inf")]
    tables, given = os.path.join(scratch, "landed"), {}
    for low, high in zip(edges, edges[1:]):
        part = answers.where((F.col("response_id") >= low) & (F.col("response_id") < high))
        part.coalesce(1).write.mode("append").parquet(os.path.join(tables, "detail_responses.parquet"))
        rows = s_responses.stream_box_office_star(spark, tables, os.path.join(scratch, "star")).collect()
        for row in rows:
            assert given.setdefault(row.Director, row.DirectorId) == row.DirectorId
    whole = s_responses.stream_box_office_star(spark, odd, os.path.join(scratch, "whole")).collect()
    assert sorted(rows) == sorted(whole) and len({r.DirectorId for r in whole}) == len({r.Director for r in whole}) > 50
