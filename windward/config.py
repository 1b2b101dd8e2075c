"""Session-level helpers shared by jobs that write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

INITIAL_WATERLINE = "00000000_000000"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that land intermediate tables or streaming checkpoints put them
    here so that every executor (and a restarted driver) can see them.
    The setting is read from the session and never invented: a machine
    local temporary folder would be invisible to the rest of a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that "
            "every node of the cluster can read and write"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
