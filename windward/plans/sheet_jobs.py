"""Jobs over decoded sheets: framing, cleaning, conversion to bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windward.config import run_dir
from windward.operators import sheets
from windward.plans.staged_load import load_bronze
from windward.schemas import SILVER_SCHEMA
from windward.sources.files import read_silver
from windward.sources.tables import kept_once, read_table, stored


def _sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def sheet_frames(spark: SparkSession, root: str) -> DataFrame:
    return sheets.sheet_frames(_sheets(spark, root))


def clean_sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    return sheets.clean_sheet_cells(_sheets(spark, root))


def sheets_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    return sheets.sheets_to_bronze(_sheets(spark, root))


def sheet_header_labels(spark: SparkSession, root: str) -> DataFrame:
    return sheets.sheet_header_labels(_sheets(spark, root))


def arrival_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return sheets.arrival_table_rows(_sheets(spark, root))


def retirements(spark: SparkSession, root: str) -> DataFrame:
    return sheets.retirements(_sheets(spark, root))


def load_wide_sheets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the sheets that got columns on the right; ``target`` also keeps the list of those still ``rejected``."""
    target = target or run_dir(spark, "wide-sheets")
    bronze, rejected = sheets.wide_sheets_to_bronze(_sheets(spark, root))
    load_bronze(stored(bronze, "converted-sheets"), spark.createDataFrame([], SILVER_SCHEMA), target)
    kept_once(rejected, f"{target}/rejected")
    return read_silver(spark, f"{target}/silver")


def refresh_silver(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load decoded sheets: every snapshot to bronze, and to silver those past their series' waterline.

    Returns the new silver rows.  ``target`` keeps the stores (default: a fresh shared folder);
    a stopped load is finished by calling again with the same one.
    """
    target = target or run_dir(spark, "sheet-load")
    bronze = stored(sheets.sheets_to_bronze(_sheets(spark, root)), "converted-sheets")
    load_bronze(bronze, read_table(spark, root, "silver_reports"), target)
    return read_silver(spark, f"{target}/silver")
