"""Immutable table versions under one folder: ``<root>/v=<n>``.

A reader takes the highest version that has Spark's ``_SUCCESS`` marker, so a
half-written version is never read and a crashed write is simply redone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries (files and folders) of ``path``; empty when it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, posixpath.join(path, "_SUCCESS"))


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    found = []
    for name in list_dirs(spark, root):
        if name.startswith("v=") and name[2:].isdigit() and committed(spark, posixpath.join(root, name)):
            found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None."""
    found = versions(spark, root)
    return posixpath.join(root, f"v={found[-1]}") if found else None


def next_version_path(spark: SparkSession, root: str) -> str:
    found = versions(spark, root)
    return posixpath.join(root, f"v={(found[-1] + 1) if found else 0}")


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if there is one already."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.createNewFile(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, making its folders and replacing a file that is there."""
    fs, hpath, jvm = _fs(spark, target)
    fs.mkdirs(hpath.getParent())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    qualified = fs.makeQualified(hpath)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(qualified.toUri(), fs.getConf())
    context.rename(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(source)), qualified, options)


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON marker file (one object) at ``path``, replacing it.

    Markers record progress of restartable jobs. They are written with the
    Hadoop file system API directly, since a Spark job per marker would cost
    more than the marker is worth.
    """
    import json
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(json.dumps(content, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The JSON object of the marker at ``path``, or None when there is none."""
    import json
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        return json.loads(text) if text else None
    except ValueError:  # a marker cut short by a stop counts as absent
        return None
