"""Jobs over staged workbooks: decoding, conversion and the full chain to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windward.config import run_dir
from windward.operators import staging
from windward.plans import staged_load
from windward.sources.files import read_silver
from windward.sources.tables import read_table
from windward.sources.xlsx import decode_workbooks as decode


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_workbooks")


def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = decode(_staged(spark, root))
    return rows


def convert_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return staging.convert_workbooks(_staged(spark, root))


def staging_inventory(spark: SparkSession, root: str) -> DataFrame:
    return staging.staging_inventory(_staged(spark, root))


def staging_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """The new silver rows after a whole load of staged workbooks, each series after its own waterline."""
    target = run_dir(spark, "staged-load")
    load_staged_snapshots(spark, root, target)
    return read_silver(spark, f"{target}/silver")


def load_staged_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load all staged workbooks into the stores under ``target`` (default: a fresh shared folder)."""
    silver = read_table(spark, root, "silver_reports")
    return staged_load.load_staged_snapshots(_staged(spark, root), silver, target or run_dir(spark, "staged-load")).report
