"""Where jobs of this package keep intermediate tables and stream checkpoints.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so any
executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: Callable[[], str]) -> str:
    """Set the checkpoint folder to ``fallback()`` only when the session has none
    (for local runs and tests); a configured folder is always kept."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback())
        return checkpoint_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/spreadledger/{name}-{uuid.uuid4().hex}"
