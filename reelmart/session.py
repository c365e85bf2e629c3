"""Session helpers: building a session for local runs and locating shared work space.

Jobs never invent storage locations. Intermediate tables, checkpoints and
streaming progress go under the shared folder the cluster names in
``spark.checkpoint.dir``; a local session built by :func:`local_session` points
that setting at a folder the caller passes in.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

#: Settings every session running these jobs should carry. Times in the data are
#: UTC, so the session time zone is pinned; adaptive execution re-plans joins and
#: coalesces or splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(work_dir: str, cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "reelmart") -> SparkSession:
    """A ``local[cores]`` session for tests and single-machine runs.

    ``work_dir`` becomes ``spark.checkpoint.dir``; the web UI stays off.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", work_dir))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, work_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or fallback)
    return work_root(spark)


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() names a per-application subfolder; work beside it.
        return posixpath.dirname(current.rstrip("/"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return posixpath.join(work_root(spark), *parts)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable settings of :data:`RECOMMENDED_CONF` on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass
