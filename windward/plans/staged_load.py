"""The whole load of staged workbooks: bronze, silver, waterlines, then staging.

A load has a ``target`` folder with two stores, ``bronze`` and ``silver``, written in
that order with one partition per snapshot, and ``waterlines``: where each series stood
when the load first started.  A load that was stopped is run again with the same
``target``.  It takes up those waterlines, so snapshots already half written are written
again in place: none is lost and none repeated.

Staging is a table of files.  Clearing it means writing the listing of those that stay,
after both stores; no staged file is deleted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.config import INITIAL_WATERLINE
from windward.functions.keys import bronze_name, key_in_name, object_name, race_of, series_of
from windward.operators.bronze_typing import bronze_to_silver
from windward.operators.sheets import sheet_frames, sheets_to_bronze
from windward.operators.waterline import newer_rows, silver_marks
from windward.sources.files import read_silver, write_bronze, write_silver
from windward.sources.tables import kept_once, stored
from windward.sources.xlsx import decode_all


class StagedLoad(NamedTuple):
    report: DataFrame  # one row per staged file: what became of it
    staging: DataFrame  # listing of the files that stay
    waterlines: DataFrame  # per series loaded, read back from silver


def load_bronze(bronze: DataFrame, silver: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write converted snapshots to the bronze store of ``target``, and those past their waterline to silver.

    ``silver`` is the history so far.  Returns the waterlines from which the load started, kept
    across restarts, and those after it, read back from silver once it is written.
    """
    marks = kept_once(silver_marks(silver), f"{target}/waterlines")
    write_bronze(bronze, f"{target}/bronze")
    write_silver(bronze_to_silver(newer_rows(bronze, marks, F.col("file_name"))), f"{target}/silver")
    return marks, kept_once(silver_marks(read_silver(bronze.sparkSession, f"{target}/silver")), f"{target}/new-waterlines")


def convert_staged(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert the workbooks of a staging listing once: bronze rows with ``csv_path``, and what became of each file.

    The second table has ``path, readable, status`` and ``n``, the number of bronze rows.
    Each file is converted under its path, so two files of one name stay apart.
    """
    workbooks = listing.where(F.col("path").endswith(".xlsx")).select(F.col("path").alias("file_name"), "content")
    decoded = stored(decode_all(workbooks), "decoded-workbooks")
    rows = decoded.where("error IS NULL AND row_idx IS NOT NULL").withColumn("race", race_of(object_name("file_name")))
    converted = stored(sheets_to_bronze(rows).withColumnRenamed("file_name", "csv_path"), "converted-workbooks")
    opened = decoded.groupBy(F.col("file_name").alias("path")).agg(F.bool_and(F.col("error").isNull()).alias("readable"))
    frames = sheet_frames(rows).select(F.col("file_name").alias("path"), "status")
    counts = converted.groupBy("csv_path").agg(F.count(F.lit(1)).alias("n"))
    files = listing.select("path").join(opened, "path", "left").join(frames, "path", "left")
    files = files.join(counts, bronze_name("path") == F.col("csv_path"), "left").drop("csv_path")
    return converted.withColumn("file_name", object_name("csv_path")), files


def load_staged_snapshots(listing: DataFrame, silver: DataFrame, target: str) -> StagedLoad:
    """Load the staged workbooks of ``listing`` and report the outcome of every file.

    ``silver`` is the history so far.  Outcomes: ``ignored`` (not a workbook),
    ``unreadable``, ``rejected`` (empty, contradictory or too wide), ``no_key``, ``late``
    (at or below the waterline, so kept in bronze only) and ``loaded``.  The last three
    leave staging once both stores are written.
    """
    bronze, files = convert_staged(listing)
    marks, after = load_bronze(bronze, silver, target)
    report = stored(file_outcomes(files, marks), "staged-load-report")
    left = listing.join(report.where("cleared").select("path"), "path", "left_anti")
    return StagedLoad(report, stored(left, "staging"), after)


def file_outcomes(files: DataFrame, marks: DataFrame) -> DataFrame:
    """``path, file_ts, outcome, bronze_rows, silver_rows, cleared`` of converted files, given the waterlines before."""
    name = object_name("path")
    files = files.withColumns({"file_ts": key_in_name(name, ".xlsx"), "series": series_of(name)}).join(marks, "series", "left")
    outcome = (
        F.when(~F.col("path").endswith(".xlsx"), "ignored")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("status").isNull() | F.col("status").isin("conflict", "too_wide"), "rejected")
        .when(F.col("file_ts").isNull(), "no_key")
        .when(F.col("file_ts") <= F.coalesce("waterline", F.lit(INITIAL_WATERLINE)), "late")
        .otherwise("loaded")
    )
    n = F.when(F.col("path").endswith(".xlsx"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return files.select("path", "file_ts", outcome.alias("outcome"), n.alias("bronze_rows")).select(
        "*",
        F.when(F.col("outcome") == "loaded", F.col("bronze_rows")).otherwise(F.lit(0)).cast("long").alias("silver_rows"),
        F.col("outcome").isin("no_key", "late", "loaded").alias("cleared"),
    )
