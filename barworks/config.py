"""Where jobs put intermediate files.

Staged tables and stream checkpoints go under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so that any executor can read them after another one is lost.  Only
a local-mode session without a configured folder gets a private one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only for a local-mode session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barworks-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared scratch root."""
    return f"{shared_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
