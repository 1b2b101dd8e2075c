"""Streams over silver snapshots: latest positions and leader changes.

Both keep their running result in Spark's checkpointed state store (a
streaming aggregation), so snapshots may arrive in any order: a late
snapshot never replaces a newer position, and it is placed by its key among
the leaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from windward.functions.keys import series_of
from windward.operators.silver_view import BOAT, boat_order_key, is_valid
from windward.operators.standings import latest_row_key, leader_changes_from
from windward.schemas import SILVER_SCHEMA
from windward.streaming.ledger import current_table, write_table

POSITION_VALUES = ["file_ts", "time_in_france", "latitude", "longitude", "dtf", "rank"]
POSITION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BOAT]
    + [
        T.StructField("file_ts", T.StringType()),
        T.StructField("time_in_france", T.TimestampNTZType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("dtf", T.FloatType()),
        T.StructField("rank", T.StringType()),
    ]
)
LEADER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["series", "file_ts", "nation", "sail", "sailor"]]
)


def _silver_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).withColumn("series", series_of("file_name"))


def _run(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir).outputMode("complete")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_latest_positions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain every boat's latest position, keyed by boat, in ``output_dir``."""
    rows = _silver_stream(spark, source_dir, max_files_per_trigger)
    payload = F.struct(*POSITION_VALUES)
    latest = rows.groupBy(*BOAT).agg(F.max_by(payload, latest_row_key()).alias("p")).select(
        *BOAT, *[F.col(f"p.{c}").alias(c) for c in POSITION_VALUES]
    )
    writer = latest.writeStream.foreachBatch(lambda df, batch_id: write_table(df, output_dir, batch_id))
    return _run(writer, checkpoint_dir, available_now)


def read_latest_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current table: one row per boat."""
    return current_table(spark, output_dir, POSITION_SCHEMA)


def start_leader_changes(
    spark: SparkSession,
    source_dir: str,
    leaders_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the leader of every snapshot, from which the changes are read."""
    rows = _silver_stream(spark, source_dir, max_files_per_trigger).where(is_valid("dtf"))
    leaders = rows.groupBy("series", "file_ts").agg(
        F.min_by(F.struct("nation", "sail", "sailor"), F.struct(F.col("dtf"), boat_order_key())).alias("b")
    ).select("series", "file_ts", "b.nation", "b.sail", "b.sailor")
    writer = leaders.writeStream.foreachBatch(lambda df, batch_id: write_table(df, leaders_dir, batch_id))
    return _run(writer, checkpoint_dir, available_now)


def read_leader_changes(spark: SparkSession, leaders_dir: str) -> DataFrame:
    """The current list of leader changes; late snapshots are placed by their key."""
    return leader_changes_from(current_table(spark, leaders_dir, LEADER_SCHEMA))
