"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windward.config import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared table and read it back.

    Cuts the lineage so that lost executors cost no recomputation, and tells
    Spark the true size, so that later joins broadcast it only when it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
