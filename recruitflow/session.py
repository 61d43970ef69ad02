"""Session settings and per-run working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`).

    On a cluster it must be set to shared storage every executor can reach. A
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder.")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="recruitflow-checkpoints-"))
        base = sc.getCheckpointDir()
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and stream checkpoints, under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def recommended_conf(shuffle_partitions: int, partition_bytes: str = "256m") -> dict[str, str]:
    """Settings the jobs are written for: adaptive execution, skew splitting, UTC session,
    and RocksDB for streaming deduplication state that outgrows memory.

    `shuffle_partitions` is the starting shuffle width (adaptive execution
    coalesces it); size it to the largest shuffle divided by about 256 MB.
    `partition_bytes` sets both the scan split size and the adaptive target.
    """
    return {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
