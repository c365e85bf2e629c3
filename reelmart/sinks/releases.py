"""Releases: sets of tables that are published together and never changed afterwards.

Every release is a folder ``<root>/v=<n>`` of its own. It becomes the current one when its
marker is written, after all of its tables, so readers switch from one complete set to the
next, and a release that they are still reading stays as it is. A run that stops halfway
leaves a folder without a marker, which nobody reads.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.sinks import versioned

#: Releases of this process that stay when it publishes the same tables again and again.
KEEP = 5

#: Finished releases of this process by root, oldest first.
_MADE: dict[str, list[str]] = defaultdict(list)


def _claimed(spark: SparkSession, root: str) -> str:
    """A new release folder that no other run gets."""
    taken = [int(n[2:]) for n in versioned.list_dirs(spark, root) if n.startswith("v=") and n[2:].isdigit()]
    number = max(taken, default=-1) + 1
    while not versioned.create_new(spark, posixpath.join(root, f"v={number}", "_claimed")):
        number += 1
    return posixpath.join(root, f"v={number}")


@contextmanager
def release(spark: SparkSession, root: str, keep: int = KEEP) -> Iterator[str]:
    """The folder of a new release of the tables under ``root``, to write them to.

    Leaving the block makes it the current release; leaving it by an error changes nothing
    for readers. Releases that this process made before the last ``keep`` ones are removed;
    those of other runs are not touched.
    """
    path = _claimed(spark, root)
    yield path
    versioned.write_marker(spark, posixpath.join(path, "_SUCCESS"), {"tables": sorted(versioned.list_dirs(spark, path))})
    _MADE[root].append(path)
    while len(_MADE[root]) > max(keep, 1):
        versioned.remove(spark, _MADE[root].pop(0))


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete release under ``root``, or None."""
    return versioned.latest_version(spark, root)


def publish_table(spark: SparkSession, rows: DataFrame, root: str, name: str = "table") -> DataFrame:
    """Publish ``rows`` as a release of one table and return it as published."""
    with release(spark, root) as path:
        rows.write.parquet(posixpath.join(path, name))
    return spark.read.parquet(posixpath.join(path, name))
