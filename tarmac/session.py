"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small-in-bytes stages can still be CPU-heavy (the per-flight seat fold,
    # the many-set dependency passes); keep them spread over the task slots
    # instead of merging them into one task by size.  Large inputs are far
    # above this floor, so it changes nothing at scale.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files go when nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (ids already seen, seats left per flight) can outgrow
    # executor memory; RocksDB keeps it on local disk, checkpointed remotely.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on.

    The jobs compare timestamps by UTC day, so the session time zone is
    pinned to UTC.  Adaptive execution is on so that join strategies and
    skewed partitions are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder that the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; without it a cluster session fails, as executors would write to their own
    disks.  A local session without one (a laptop or a test) gets a fresh folder.
    """
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.partition("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        found = tempfile.mkdtemp(prefix="tarmac-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return spark.sparkContext.getCheckpointDir() or found


def default_store_root(spark: SparkSession, key: str) -> str:
    """Folder where job outputs for input ``key`` are kept.

    Uses ``tarmac.store.dir`` when set, else a folder beside the checkpoints,
    so that every executor sees the same files.  ``key`` separates outputs of
    different inputs so that a restartable stage never reuses another input's
    tables.
    """
    base = spark.conf.get("tarmac.store.dir", None)
    if not base:
        shared = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        base = shared.rstrip("/") + "/tarmac-store"
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in key.strip("/"))
    return f"{base.rstrip('/')}/{safe or 'default'}"


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, os.cpu_count() or 1)


#: Rows that a task is to get at most when a table is dealt out by a key.
ROWS_PER_TASK = 200_000


@contextmanager
def tasks_by_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles that run within the block have a task for each ``ROWS_PER_TASK`` of ``rows``.

    So the memory of a task stays the same however large the tables are.  Where the session's
    own number of tasks is enough, nothing changes.
    """
    number, merge = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {key: spark.conf.get(key) for key in (number, merge)}
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks > shuffle_partitions(spark):
        spark.conf.set(number, str(tasks))
        spark.conf.set(merge, "false")  # merging by bytes would give a task many rows that compress well
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
