"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# A dimension is broadcast only when it is proven to hold at most this many rows
# and bytes; larger ones fall back to a shuffle join (AQE then handles skew).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 512 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write intermediate tables and streaming checkpoints below it, never to
    a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint()`` uses the configured folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ridelake/{name}-{uuid.uuid4().hex[:12]}"
