"""Typing of bronze display strings into the silver time series.

The whole step is one projection over the bronze scan: no shuffle, no
Python.  A waterline filter on the snapshot key comes first so that, on a
bronze layout partitioned by file name, Spark skips old files entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.config import INITIAL_WATERLINE
from windward.functions.keys import key_in_name
from windward.functions.parsers import (
    DEFAULT_OVERRIDES,
    coordinate_from_pieces,
    coordinate_pieces,
    nation_code,
    parse_coordinate,
    parse_heading,
    parse_measure,
    report_time,
    report_time_from_key,
    sail_number,
    sailor_name,
    split_tokens,
    team_name,
)
from windward.schemas import HEADING_COLUMNS, MEASURE_COLUMNS, SILVER_COLUMNS


def with_snapshot_key(bronze: DataFrame, extension: str = ".csv") -> DataFrame:
    """Add ``file_ts``, the key carried by ``file_name`` (NULL if none)."""
    return bronze.withColumn("file_ts", key_in_name("file_name", extension))


def to_silver(keyed: DataFrame, overrides=DEFAULT_OVERRIDES, invalid_coordinate: str = "nan") -> DataFrame:
    """The typed silver projection of keyed bronze rows.

    Two stacked projections: the first splits each text once, the second
    reads the pieces.  Catalyst keeps them apart (a non-trivial expression
    used several times is not inlined), so no split is evaluated twice;
    both still run in one whole-stage-codegen pipeline.
    """
    pieces = keyed.select(
        "*",
        coordinate_pieces("latitude").alias("_lat"),
        coordinate_pieces("longitude").alias("_lon"),
        split_tokens("skipper_boat").alias("_skipper"),
        split_tokens("nationality_sail").alias("_nation"),
    )
    return pieces.select(
        "file_name",
        "race",
        "rank",
        coordinate_from_pieces("_lat", invalid_coordinate).alias("latitude"),
        coordinate_from_pieces("_lon", invalid_coordinate).alias("longitude"),
        *[parse_heading(c).alias(c) for c in HEADING_COLUMNS],
        *[parse_measure(c).alias(c) for c in MEASURE_COLUMNS],
        sailor_name("skipper_boat", overrides, tokens="_skipper").alias("sailor"),
        team_name("skipper_boat", overrides, tokens="_skipper").alias("team"),
        nation_code("nationality_sail", tokens="_nation").alias("nation"),
        sail_number("nationality_sail", tokens="_nation").alias("sail"),
        report_time_from_key("file_ts", "time").alias("time_in_france"),
        "file_ts",
    )


def bronze_to_silver(bronze: DataFrame, waterline: str = INITIAL_WATERLINE, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    """Typed silver rows of the bronze snapshots newer than ``waterline``.

    Rows whose file name carries no snapshot key are rejects and never
    appear (see :func:`rejected_files`).  Repeated rows stay repeated.
    """
    keyed = with_snapshot_key(bronze).where(F.col("file_ts") > F.lit(waterline))
    return to_silver(keyed, overrides)


def rejected_files(bronze: DataFrame) -> DataFrame:
    """Bronze files whose names carry no snapshot key, with their row counts."""
    return (
        bronze.where(key_in_name("file_name").isNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def parse_quality(bronze: DataFrame) -> DataFrame:
    """Per keyed bronze file, how many values the typing step could not parse."""
    typed = to_silver(with_snapshot_key(bronze).where(F.col("file_ts").isNotNull()))

    def nulls(cols):
        return sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))

    return typed.groupBy("file_name", "file_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.isnan("latitude")).alias("nan_latitude"),
        F.count_if(F.isnan("longitude")).alias("nan_longitude"),
        F.sum(nulls(HEADING_COLUMNS)).cast("long").alias("null_headings"),
        F.sum(nulls(MEASURE_COLUMNS)).cast("long").alias("null_measures"),
        F.count_if(F.col("time_in_france").isNull()).alias("null_time"),
        F.count_if(F.col("sailor") == "").alias("empty_sailor"),
    )


def parsed_coordinates(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "file_name",
        F.col("latitude").alias("latitude_text"),
        F.col("longitude").alias("longitude_text"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
    )


def parsed_headings(bronze: DataFrame) -> DataFrame:
    return bronze.select("file_name", *[parse_heading(c).alias(c) for c in HEADING_COLUMNS])


def parsed_measures(bronze: DataFrame) -> DataFrame:
    return bronze.select("file_name", *[parse_measure(c).alias(c) for c in MEASURE_COLUMNS])


def split_names(bronze: DataFrame, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    return bronze.select(
        "file_name",
        sailor_name("skipper_boat", overrides).alias("sailor"),
        team_name("skipper_boat", overrides).alias("team"),
        nation_code("nationality_sail").alias("nation"),
        sail_number("nationality_sail").alias("sail"),
    )


def report_times(bronze: DataFrame) -> DataFrame:
    return bronze.select("file_name", "time", report_time("file_name", "time").alias("time_in_france"))


__all__ = ["SILVER_COLUMNS", "bronze_to_silver", "to_silver", "rejected_files", "parse_quality"]
