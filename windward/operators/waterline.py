"""Load progress (waterlines) derived from the data itself.

A waterline is the largest snapshot key loaded into silver for a series.
Deriving it from silver, instead of a side file, means it can never drift
from what is actually stored; an empty batch never moves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.config import INITIAL_WATERLINE
from windward.functions.keys import KEY_PATTERN, key_in_name, series_of
from windward.operators.ingest import series_names


def silver_marks(silver: DataFrame) -> DataFrame:
    """``(series, waterline)``: the largest silver key of each series present."""
    return silver.groupBy(series_of("file_name").alias("series")).agg(F.max("file_ts").alias("waterline"))


def newer_rows(rows: DataFrame, marks: DataFrame, name: Column) -> DataFrame:
    """Rows of snapshots newer than their series' waterline.

    ``name`` is the bronze name (``.csv``) of a row's snapshot; names without a key
    are dropped.  Apply it to the raw input: only file names are looked at, so old
    snapshots cost neither decoding nor framing.  A series missing from ``marks``
    starts from the initial waterline.
    """
    marks = marks.select(F.col("series").alias("_series"), F.col("waterline").alias("_waterline"))
    newer = key_in_name(name) > F.coalesce("_waterline", F.lit(INITIAL_WATERLINE))
    return rows.join(marks, series_of(name) == F.col("_series"), "left").where(newer).drop("_series", "_waterline")


def current_waterline(race_series: DataFrame, silver: DataFrame) -> DataFrame:
    """Each configured series' waterline, initial when silver has none."""
    return (
        series_names(race_series)
        .join(silver_marks(silver), "series", "left")
        .select("series_id", "series", F.coalesce("waterline", F.lit(INITIAL_WATERLINE)).alias("waterline"))
    )


def next_waterline(race_series: DataFrame, silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """The waterline after loading the bronze files newer than the current one."""
    current = current_waterline(race_series, silver)
    files = bronze.select("file_name").distinct().select(
        "file_name", series_of("file_name").alias("series"), key_in_name("file_name").alias("key")
    ).where(F.col("key").isNotNull())
    newer = files.join(current.select("series", F.col("waterline").alias("_prev")), "series").where(
        F.col("key") > F.col("_prev")
    )
    cand = newer.groupBy("series").agg(F.max("key").alias("_max"), F.count_distinct("file_name").alias("new_files"))
    return current.join(cand, "series", "left").select(
        "series_id",
        F.col("waterline").alias("previous"),
        F.coalesce("_max", "waterline").alias("waterline"),
        F.col("_max").isNotNull().alias("advanced"),
        F.coalesce("new_files", F.lit(0)).cast("long").alias("new_files"),
    )


def waterline_health(race_series: DataFrame, load_marks: DataFrame, silver: DataFrame) -> DataFrame:
    """Recorded versus derived waterline: missing, corrupt, ok, reset, behind, ahead."""
    recorded = load_marks.groupBy("series_id").agg(
        F.max_by("waterline", F.struct("written_at", "waterline")).alias("recorded")
    )
    derived = current_waterline(race_series, silver)
    r, d = F.col("recorded"), F.col("derived")
    status = (
        F.when(r.isNull() | (r == ""), "missing")
        .when(~r.rlike(KEY_PATTERN), "corrupt")
        .when(r == d, "ok")
        .when(r == INITIAL_WATERLINE, "reset")
        .when(r < d, "behind")
        .otherwise("ahead")
    )
    return (
        derived.select("series_id", F.col("waterline").alias("derived"))
        .join(recorded, "series_id", "left")
        .select("series_id", "recorded", "derived", status.alias("status"))
    )


def recover_missing_snapshots(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Converted snapshots that never reached silver; late ones are flagged."""
    files = (
        bronze.select("file_name", key_in_name("file_name").alias("file_ts"))
        .where(F.col("file_ts").isNotNull())
        .groupBy("file_name", "file_ts")
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
    )
    loaded = silver.select("file_name").distinct()
    missing = files.join(loaded, "file_name", "left_anti").withColumn("series", series_of("file_name"))
    marks = silver_marks(silver)
    return missing.join(marks, "series", "left").select(
        "file_name",
        "series",
        "file_ts",
        "bronze_rows",
        F.coalesce(F.col("file_ts") <= F.col("waterline"), F.lit(False)).alias("late"),
    )
