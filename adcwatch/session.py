"""Session and shared work-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "adcwatch", shuffle_partitions: int | None = None, checkpoint_dir: str | None = None):
    """A session with the settings the jobs are tuned for: adaptive execution (partition
    coalescing and skew-join splitting), UTC session time and no web UI.

    Broadcast joins are chosen only from proven sizes: the planner's estimate-based broadcast is
    off, adaptive execution broadcasts a side once it has measured its shuffle output (up to
    10 MB), and dimension tables are counted before an explicit broadcast
    (``operators.joins.broadcast_if_small``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "10MB")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    b = b.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")  # files go once nothing refers to them
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put lineage cuts, staged tables and streaming checkpoints below it, so that they survive
    the loss of an executor.  Without it they fail: no other folder is known to be shared."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path below the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark)}/adcwatch/{name}-{uuid.uuid4().hex[:12]}"
