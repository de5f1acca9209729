"""Shared working folders taken from the Spark session.

Jobs that must write intermediate or side outputs (quarantine folders,
lineage cuts, staging tables) place them under the shared folder that the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session, never invented here, so every executor sees the same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session names none: a job that needs shared scratch
    space cannot pick a folder that only one machine can see.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for a job's side output.

    It lies under the shared checkpoint root, or under the warehouse folder
    (where the cluster keeps its tables) when the session names no
    checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/farelane/{purpose}-{uuid.uuid4().hex[:12]}"
