"""Where jobs write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their snapshots, ledgers and stream checkpoints below it, so
    every executor sees them and a lost executor loses nothing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/gamepulse/{job}/{uuid.uuid4().hex}"
