"""Session settings the jobs rely on, and the shared work folder.

The jobs need the session zone pinned to UTC (timestamps are UTC instants) and
adaptive execution on, so Spark coalesces small shuffle partitions, splits
skewed join partitions and switches joins to broadcast only when the measured
side is small.  :func:`configure` sets those on an existing session without
touching anything else.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Adaptive execution merges small shuffle partitions up to this size.  It counts compressed
    # bytes, and a task that joins and aggregates wide rows needs many times as much memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and enable adaptive execution."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def builder(app_name: str = "ridepulse", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings the jobs expect."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED.items():
        b = b.config(key, value)
    b = b.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs that keep state (profile snapshots, stream checkpoints, saved models)
    write below it, never to a machine-local temporary folder.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not jdir.isDefined():
        # DataFrame.checkpoint() writes below the context's checkpoint directory.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        # A single-machine session has no shared folder; use a fresh one of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridepulse-checkpoints-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ridepulse/{purpose}/{uuid.uuid4().hex}"
