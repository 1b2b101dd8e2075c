"""Hourly download outcomes, counted as the attempt log streams in.

Log lines shipped twice are dropped by attempt id (the ids seen are kept
in the checkpointed state), then attempts are counted per whole UTC hour
of ``attempted_at`` and outcome.  Every batch updates the counts, also those
of hours long past when attempts are logged late.  Pass ``watermark`` (e.g.
"7 days") to bound the ids kept; a line shipped again later than that counts
twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from windward.streaming.ledger import current_table, write_table

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("file_ts", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("attempts", T.LongType()),
    ]
)


def start(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    watermark: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(ATTEMPT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    attempts = reader.parquet(source_dir)
    if watermark:
        attempts = attempts.withWatermark("attempted_at", watermark).dropDuplicatesWithinWatermark(["attempt_id"])
    else:
        attempts = attempts.dropDuplicates(["attempt_id"])
    outcome = F.coalesce(F.col("http_status").cast("string"), F.lit("no response"))
    counts = attempts.groupBy(F.window("attempted_at", "1 hour").alias("w"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("attempts")
    ).select(F.col("w.start").alias("window_start"), "outcome", "attempts")
    writer = (
        counts.writeStream.foreachBatch(lambda df, batch_id: write_table(df, output_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("complete")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, output_dir: str):
    """Current count per hour and outcome."""
    return current_table(spark, output_dir, COUNT_SCHEMA)
