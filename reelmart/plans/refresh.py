"""End-to-end refresh of the film marts, restartable after a stop.

One run rebuilds trusted credits and trusted details from the raw tables, then
publishes the box-office and ratings stars (each dimension before its fact)
and the country and language bridges, all from the same trusted-details
snapshot. Every stage, once its output is written, records a small marker
file: the input fingerprint, the generation of the trusted snapshot it was
built from and its row count. A rerun skips stages whose marker matches and
redoes the rest, so a stop at any point ends, after the rerun, in the same
eight tables as an uninterrupted run. Outputs are replaced, never appended.
"""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.modeling import attach_surrogate_key, build_bridge, build_dimension
from reelmart.operators.cleaning import require_non_null
from reelmart.plans.credits import credit_lines, trusted_credits_frame
from reelmart.plans.details import clean_details_frame, detail_batches, explode_batches_frame
from reelmart.plans.schemas import LIST_SEPARATOR, STAR_ID, STAR_KEY, STARS
from reelmart.sinks import versioned
from reelmart.sinks.parquet import write_n_files, write_parquet
from reelmart.sources.tables import files_fingerprint

PUBLISHED = ["trusted_credits", "trusted_details", "box_office_fact", "box_office_director_dim",
             "ratings_fact", "ratings_director_dim", "country_bridge", "language_bridge"]


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A name for one state of the raw input: it changes when a file is replaced."""
    return files_fingerprint(credit_lines(spark, tables_dir), detail_batches(spark, tables_dir))


class _Stages:
    def __init__(self, spark: SparkSession, root: str, fingerprint: str):
        self.spark, self.root, self.fingerprint = spark, root, fingerprint

    def path(self, name: str) -> str:
        return posixpath.join(self.root, "tables", name)

    def _marker_path(self, stage: str) -> str:
        return posixpath.join(self.root, "_stages", f"{stage}.json")

    def marker(self, stage: str) -> dict | None:
        return versioned.read_marker(self.spark, self._marker_path(stage))

    def done(self, stage: str, source: str) -> dict | None:
        m = self.marker(stage)
        if m and m["fingerprint"] == self.fingerprint and m["source"] == source:
            return m
        return None

    def record(self, stage: str, generation: str, source: str, rows: int) -> dict:
        m = {"stage": stage, "fingerprint": self.fingerprint, "generation": generation,
             "source": source, "rows": int(rows)}
        versioned.write_marker(self.spark, self._marker_path(stage), m)
        return m


def _write_counted(df: DataFrame, path: str, files: int | None = None) -> int:
    """Write ``df`` (replacing ``path``) and return its row count, observed while writing
    or, where rows are sorted into ``files``, taken from the footers of those files."""
    if files:
        write_n_files(df, path, files)
        return df.sparkSession.read.parquet(path).count()
    observation = Observation()
    write_parquet(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


STAGE_ORDER = ["trusted_credits", "trusted_details", "box_office", "ratings", "country_bridge",
               "language_bridge"]


def _run_together(tasks: list, parallel: bool) -> list:
    """Run independent stages, concurrently when ``parallel``: Spark schedules
    their jobs side by side, so a stage that ends in one task (a single-file
    write) does not leave the rest of the cluster idle. Errors propagate."""
    if not parallel or len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def run_refresh(spark: SparkSession, tables_dir: str, output_root: str,
                stop_after: str | None = None, parallel: bool = True) -> dict[str, int]:
    """Run (or resume) the refresh; returns rows per published table.

    Trusted credits and trusted details are built together, then, only once both
    are written, the two stars (each dimension before its fact) and the two
    bridges together. ``stop_after`` names the last stage of
    :data:`STAGE_ORDER` to run, to exercise restarts.
    """
    stages = _Stages(spark, output_root, input_fingerprint(spark, tables_dir))
    wanted = STAGE_ORDER[: STAGE_ORDER.index(stop_after) + 1] if stop_after else STAGE_ORDER
    counts: dict[str, int] = {}

    def trusted_credits_stage() -> dict:
        m = stages.done("trusted_credits", "raw")
        if m is None:
            rows = _write_counted(trusted_credits_frame(credit_lines(spark, tables_dir)),
                                  stages.path("trusted_credits"), files=1)
            m = stages.record("trusted_credits", uuid.uuid4().hex, "raw", rows)
        return {"trusted_credits": m["rows"]}

    def trusted_details_stage() -> dict:
        m = stages.done("trusted_details", "raw")
        if m is None:
            trusted_frame = clean_details_frame(explode_batches_frame(detail_batches(spark, tables_dir)))
            rows = _write_counted(trusted_frame, stages.path("trusted_details"), files=1)
            m = stages.record("trusted_details", uuid.uuid4().hex, "raw", rows)
        return {"trusted_details": m["rows"]}

    # Trusted tables first.
    trusted_tasks = [t for name, t in (("trusted_credits", trusted_credits_stage),
                                       ("trusted_details", trusted_details_stage)) if name in wanted]
    for result in _run_together(trusted_tasks, parallel):
        counts.update(result)
    if "trusted_details" not in wanted:
        return counts
    snapshot = stages.marker("trusted_details")["generation"]
    trusted = spark.read.parquet(stages.path("trusted_details"))

    def star_stage(star: str):
        def run() -> dict:
            # Dimension published first, the fact joined to the published dimension.
            spec = STARS[star]
            fact_name, dim_name = f"{star}_fact", f"{star}_director_dim"
            m = stages.done(star, snapshot)
            if m is None:
                kept = require_non_null(trusted, spec["required"])
                dim_path, fact_path = stages.path(dim_name), stages.path(fact_name)
                dim_rows = _write_counted(build_dimension(kept, STAR_KEY, STAR_ID), dim_path)
                published_dim = spark.read.parquet(dim_path)
                fact = attach_surrogate_key(kept.select(*spec["fact"], STAR_KEY), published_dim, STAR_KEY, STAR_ID)
                fact_rows = _write_counted(fact.select(*spec["fact"], STAR_ID), fact_path)
                stages.record(dim_name, snapshot, snapshot, dim_rows)
                m = stages.record(star, snapshot, snapshot, fact_rows)
            return {fact_name: m["rows"], dim_name: stages.marker(dim_name)["rows"]}
        return run

    def bridge_stage(name: str, column: str):
        def run() -> dict:
            m = stages.done(name, snapshot)
            if m is None:
                rows = _write_counted(build_bridge(trusted, ["Title"], column, LIST_SEPARATOR), stages.path(name))
                m = stages.record(name, snapshot, snapshot, rows)
            return {name: m["rows"]}
        return run

    refined = {"box_office": star_stage("box_office"), "ratings": star_stage("ratings"),
               "country_bridge": bridge_stage("country_bridge", "Country"),
               "language_bridge": bridge_stage("language_bridge", "Language")}
    for result in _run_together([task for name, task in refined.items() if name in wanted], parallel):
        counts.update(result)
    return counts


def refresh_film_marts(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuild trusted credits and details and publish both stars and both
    bridges; returns one row per published table with its row count.

    Without ``output_root`` the tables go under the session's shared work
    folder (``spark.checkpoint.dir``), in a folder named for the input.
    """
    from reelmart.session import work_path
    root = output_root or work_path(spark, "film_marts", input_fingerprint(spark, tables_dir))
    counts = run_refresh(spark, tables_dir, root)
    return spark.createDataFrame([(name, int(counts[name])) for name in PUBLISHED],
                                 "table_name string, rows bigint")
