"""Take over an existing installation: loose workbooks and CSV files, known by name only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.functions.keys import key_in_name, object_name
from windward.operators.bronze_typing import bronze_to_silver
from windward.operators.maintenance import upsert_silver
from windward.plans.staged_load import convert_staged
from windward.schemas import BRONZE_COLUMNS
from windward.sources.files import list_staging, read_bronze, read_silver, write_silver
from windward.sources.tables import kept_once, stored


class Import(NamedTuple):
    silver: DataFrame  # what the new installation holds
    left_out: DataFrame  # (path, reason): unreadable or rejected workbooks, and objects without a snapshot key


def import_storage(spark: SparkSession, workbook_dir: str, csv_dir: str, target: str) -> Import:
    """Load all workbooks and headed CSV files of the old storage into the silver store of ``target``.

    A file may end at any column; missing ones are null, as are empty fields.  A snapshot that
    exists as workbook and as CSV comes from the workbook.  The old storage is only read.
    Raises if silver afterwards lacks a row of any object that has a snapshot key.
    """
    bronze, workbooks = convert_staged(stored(list_staging(spark, workbook_dir), "old-workbooks"))
    # A task reads many files: Spark would open few in each, and write a file again for every task.
    loose = read_bronze(spark, csv_dir, flat=True).coalesce(4 * spark.sparkContext.defaultParallelism)
    loose = stored(loose.select("file_name", "race", *[F.nullif(c, F.lit("")).alias(c) for c in BRONZE_COLUMNS]), "old-files")
    typed = stored(upsert_silver(bronze_to_silver(loose), bronze_to_silver(bronze)), "imported-snapshots")
    write_silver(typed, f"{target}/silver")

    silver = read_silver(spark, f"{target}/silver")
    expected = loose.join(bronze.select("file_name").distinct(), "file_name", "left_anti").unionByName(
        bronze.select("file_name", "race", *BRONZE_COLUMNS)
    )
    count = lambda rows, name: rows.groupBy("file_name").agg(F.count("*").alias(name))
    keyed = expected.where(key_in_name("file_name").isNotNull())
    missing = count(keyed, "want").join(count(silver, "got"), "file_name", "left").where("NOT want <=> got")
    if not missing.isEmpty():
        raise RuntimeError("some snapshots of the old storage did not reach silver whole")

    reason = (
        F.when(~F.col("path").endswith(".xlsx"), "no workbook").when(~F.col("readable"), "unreadable")
        .when(F.col("status").isNull() | F.col("status").isin("conflict", "too_wide"), "rejected")
        .when(key_in_name(object_name("path"), ".xlsx").isNull(), "no key")
    )
    unnamed = loose.select(F.col("file_name").alias("path")).distinct().where(key_in_name("path").isNull())
    left_out = workbooks.select("path", reason.alias("reason")).where("reason IS NOT NULL")
    return Import(silver, kept_once(left_out.unionByName(unnamed.withColumn("reason", F.lit("no key"))), f"{target}/left-out"))
