"""Where jobs keep their checkpoints, state and output tables.

Streaming checkpoints, stored transition tables and lineage cuts must live on
storage every executor can reach.  A cluster names that place in the
``spark.checkpoint.dir`` setting; the library reads it from the session and
never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage so checkpoints and state survive the loss of an executor"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared root and return the root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: its checkpoint and output tables."""
    return f"{checkpoint_root(spark)}/tagstream/{job}/{uuid.uuid4().hex}"
