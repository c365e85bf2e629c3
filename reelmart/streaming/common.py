"""Shared plumbing for the incremental jobs.

Landed tables are read as file streams. Each job runs with
``trigger(availableNow=True)``: it processes everything that has landed since
its last run, in micro-batches, and stops. Progress lives in the query's
checkpoint folder, so a stopped run resumes where it left off. Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that name their
output after the batch id, so a replayed batch overwrites its own output
instead of adding to it.

Kept tables are split into parts by a hash of their key. A batch reads, and where it
replaces rows also rewrites, only the parts that its own rows fall into, so its cost
follows the new data. The number of parts is the session's
``spark.sql.shuffle.partitions`` when a table is started; size that to the table.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import ColumnOrName
from reelmart.operators.enrichment import latest_per_key
from reelmart.operators.ordering import with_positions
from reelmart.sinks import versioned
from reelmart.sources.tables import table_path


# Upper bound on files per micro-batch, so catching up with a large backlog runs
# as several bounded batches rather than one batch over everything.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read a landed table as a file stream (schema taken from the landed files),
    at most ``max_files`` new files per micro-batch."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if versioned.is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def stream_root(spark: SparkSession, job: str, tables_dir: str, names: Sequence[str],
                output_root: str | None = None) -> str:
    """Folder of a job's sinks and checkpoints: ``output_root`` or, by default,
    a folder under the shared work folder named for the job's input tables.

    The name depends on where the tables live, not on the files in them, so
    files landing later are picked up by the same stream from its checkpoint.
    """
    if output_root:
        return output_root
    from reelmart.session import work_path
    tables = sorted(table_path(tables_dir, n) for n in names)
    return work_path(spark, "streams", job, hashlib.sha1("\n".join(tables).encode()).hexdigest()[:16])


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a streaming write that processes all available input, then wait."""
    run_all_until_caught_up([(writer, checkpoint)])


def run_all_until_caught_up(writers: Sequence[tuple]) -> None:
    """Start several independent streaming writes (``(writer, checkpoint)``
    pairs) together, each processing all available input, and wait for all."""
    queries = [w.option("checkpointLocation", c).trigger(availableNow=True).start() for w, c in writers]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch={batch_id:012d}")


def _batch_paths(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders of the committed batches under ``root`` (those with an id below ``before`` when given)."""
    names = [n for n in versioned.list_dirs(spark, root) if n.startswith("batch=")]
    names = [n for n in names if before is None or int(n.split("=")[1]) < before]
    return [posixpath.join(root, n) for n in names if versioned.committed(spark, posixpath.join(root, n))]


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None,
                 parts: Sequence[int] | None = None) -> DataFrame:
    """Union of committed per-batch outputs under ``root`` (those with a batch id
    below ``before``, and the ``parts`` named, when given); empty with ``schema`` when there are none."""
    paths = _batch_paths(spark, root, before)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint, part int").option("basePath", root).parquet(*paths)
    return (rows if parts is None else rows.where(F.col("part").isin(list(parts)))).drop("batch", "part")


def _in_parts(spark: SparkSession, rows: DataFrame, root: str, keys: Sequence[str],
              find: bool = True) -> tuple[DataFrame, int, list[int]]:
    """``rows``, pinned, with the ``part`` of the table under ``root`` that each belongs to;
    the number of all parts, and those that occur.

    Without ``find`` the parts that occur are not looked for (none are named), and the rows,
    which are then needed only once, are not pinned."""
    layout = posixpath.join(root, "_layout.json")
    known = versioned.read_marker(spark, layout)
    if known is None:
        known = {"parts": int(spark.conf.get("spark.sql.shuffle.partitions"))}
        versioned.write_marker(spark, layout, known)
    marked = rows.withColumn("part", F.pmod(F.hash(*keys), F.lit(known["parts"])))
    if not find:
        return marked, known["parts"], []
    marked = marked.persist()
    return marked, known["parts"], sorted(r[0] for r in marked.select("part").distinct().collect())


def _write_parts(rows: DataFrame, parts: int, path: str) -> None:
    (rows.repartition(parts, "part").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("part").parquet(path))


def _part_versions(spark: SparkSession, root: str, before: int | None = None) -> dict[str, int]:
    """Which version holds each part, as of the newest one (below ``before`` when given)."""
    numbers = sorted((int(n[2:]) for n in versioned.list_dirs(spark, root) if n.startswith("v=")), reverse=True)
    for number in numbers:
        if before is None or number < before:
            held = versioned.read_marker(spark, posixpath.join(root, f"v={number}", "_parts.json"))
            if held is not None:
                return held
    return {}


def _part_paths(root: str, held: dict[str, int], parts: Sequence[int | str] | None = None) -> list[str]:
    return [posixpath.join(root, f"v={held[p]}", f"part={p}") for p in map(str, held if parts is None else parts) if p in held]


def merge_latest(spark: SparkSession, updates: DataFrame, root: str, batch_id: int,
                 keys: Sequence[str], order: Sequence[ColumnOrName]) -> None:
    """Upsert ``updates`` into the keyed table under ``root``, which then holds, per
    key, the greatest row in ``order`` of what it held and the updates. Late rows
    older than what is held change nothing.

    The batch writes a new version of the parts that its keys belong to, and last the list
    of the version that holds each part. Replaying it starts from the same earlier list.
    """
    held = _part_versions(spark, root, before=batch_id)
    marked, parts, touched = _in_parts(spark, updates, root, keys)
    paths = _part_paths(root, held, touched)
    version = posixpath.join(root, f"v={batch_id}")
    if touched:
        current = marked.drop("part")
        if paths:
            current = current.unionByName(spark.read.schema(updates.schema).parquet(*paths))
        merged = latest_per_key(current, list(keys), list(order)).select(*updates.columns)
        _write_parts(merged.withColumn("part", F.pmod(F.hash(*keys), F.lit(parts))), parts, version)
    versioned.write_marker(spark, posixpath.join(version, "_parts.json"), held | {str(p): batch_id for p in touched})
    marked.unpersist()


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of a table that :func:`merge_latest` keeps; empty with ``schema`` when there are none."""
    held = _part_versions(spark, root)
    return spark.read.schema(schema).parquet(*_part_paths(root, held)) if held else spark.createDataFrame([], schema)


def append_new_distinct(spark: SparkSession, batch: DataFrame, root: str, batch_id: int,
                        columns: Sequence[str], schema: str) -> None:
    """Append to the table under ``root`` the distinct rows of ``batch`` that it
    does not hold yet (all ``columns`` compared, nulls equal).

    The batch is deduplicated with a hash aggregate first, so repeated copies
    collapse inside each task before any shuffle. If there are earlier batches, the
    remaining rows are anti-joined against what those put into the same parts. The batch's rows go
    to a folder named for the batch id, so replaying a batch rewrites that folder.
    """
    earlier = bool(_batch_paths(spark, root, before=batch_id))
    distinct = batch.select(*columns).dropDuplicates(list(columns))
    fresh, parts, touched = _in_parts(spark, distinct, root, columns, find=earlier)
    new = fresh
    if earlier:
        seen = read_batches(spark, root, schema, before=batch_id, parts=touched)
        new = fresh.join(seen, [fresh[c].eqNullSafe(seen[c]) for c in columns], "left_anti")
    _write_parts(new, parts, batch_folder(root, batch_id))
    fresh.unpersist()


def number_new_members(spark: SparkSession, members: DataFrame, root: str, batch_id: int, key: str, order: str,
                       id_name: str, schema: str) -> DataFrame:
    """Add to the dimension under ``root`` the values of ``key`` that it lacks and return the ids of
    all ``members`` (one row for each ``key``), as written.

    New members continue the dense ids in the order of ``order``; ids that were given stay.
    Replaying a batch starts from what earlier batches wrote, so it gives the same ids.
    """
    wanted, parts, touched = _in_parts(spark, members, root, [key])
    known = read_batches(spark, root, schema, before=batch_id, parts=touched)
    fresh = with_positions(wanted.join(known, key, "left_anti"), [order], id_name)
    before = [n for n in sorted(versioned.list_dirs(spark, root)) if n.startswith("batch=") and int(n[6:]) < batch_id]
    held = versioned.read_marker(spark, posixpath.join(root, before[-1], "_members.json"))["members"] if before else 0
    folder = batch_folder(root, batch_id)
    _write_parts(fresh.withColumn(id_name, F.col(id_name) + held).select(key, id_name, "part"), parts, folder)
    versioned.write_marker(spark, posixpath.join(folder, "_members.json"), {"members": held + fresh.count()})
    wanted.unpersist()
    return read_batches(spark, root, schema, before=batch_id + 1, parts=touched)
