"""Column names and schemas of the pipeline's layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty bronze display strings, in sheet order (columns B to U).
BRONZE_COLUMNS = [
    "rank", "nationality_sail", "skipper_boat", "time", "latitude", "longitude",
    "heading_30min", "speed_30min", "avg_speed_30min", "distance_30min",
    "heading_last_report", "speed_last_report", "avg_speed_last_report", "distance_last_report",
    "heading_24h", "speed_24h", "avg_speed_24h", "distance_24h",
    "dtf", "dtl",
]

HEADING_COLUMNS = ["heading_30min", "heading_last_report", "heading_24h"]

# Speeds, average speeds and distances for each window, then DTF and DTL.
MEASURE_COLUMNS = [
    "speed_30min", "avg_speed_30min", "distance_30min",
    "speed_last_report", "avg_speed_last_report", "distance_last_report",
    "speed_24h", "avg_speed_24h", "distance_24h",
    "dtf", "dtl",
]

BRONZE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS])

# Typed silver columns, in output order.
SILVER_COLUMNS = (
    ["file_name", "race", "rank", "latitude", "longitude"]
    + HEADING_COLUMNS
    + MEASURE_COLUMNS
    + ["sailor", "team", "nation", "sail", "time_in_france", "file_ts"]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in HEADING_COLUMNS]
    + [T.StructField(c, T.FloatType()) for c in MEASURE_COLUMNS]
    + [
        T.StructField("sailor", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("nation", T.StringType()),
        T.StructField("sail", T.StringType()),
        T.StructField("time_in_france", T.TimestampNTZType()),
        T.StructField("file_ts", T.StringType()),
    ]
)

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Columns that identify one boat within a series.
BOAT_KEY = ["series", "nation", "sail", "sailor"]
