"""Session settings the jobs are tuned for, and the shared scratch folder.

On a cluster the session is built by the platform; ``configure`` only fills in
settings that are unset.  Library code reads the checkpoint folder from the
session (``spark.checkpoint.dir``) and sets one only where none is set, as in
local tests.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the plans assume: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed join partitions; Arrow batches
# stay small because one saved page can be half a megabyte.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings where the session has none."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


#: Pages that a Python worker gets at once while a job parses them.
PAGES_AT_ONCE = 16
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def few_pages_at_once(spark: SparkSession) -> Iterator[None]:
    """Send Python workers small batches of pages in the jobs that run inside the block.

    A worker holds two batches while it reads, so with Spark's usual batches its
    memory grows with the pages of a task until they hold 64 MB each.
    """
    before = spark.conf.get(_BATCH_ROWS, None)
    spark.conf.set(_BATCH_ROWS, str(PAGES_AT_ONCE))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_ROWS)
        else:
            spark.conf.set(_BATCH_ROWS, before)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "matchday") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The session's shared checkpoint folder; sets ``fallback`` only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is not None:
        spark.sparkContext.setCheckpointDir(fallback)
        return spark.sparkContext.getCheckpointDir()
    return None
