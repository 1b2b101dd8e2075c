"""Convert workbooks to bronze CSVs as they land in staging, and clear them from it.

Staging is a table of files that downloads append to.  Each micro-batch decodes its
workbooks once, writes one CSV per snapshot, and then writes down what became of every
file.  Converted files count as cleared from that moment, the last batch's too, and a
batch that is repeated after a stop replaces its own entries.  :func:`read_staging` gives
the files that are still staged: those not yet read, unreadable, rejected, or no workbooks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from windward.operators.waterline import silver_marks
from windward.plans.staged_load import convert_staged, file_outcomes
from windward.schemas import SILVER_SCHEMA
from windward.sources.files import write_bronze
from windward.sources.tables import read_or_empty
from windward.streaming.ledger import write_batch

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
OUTCOME_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("path", "file_ts", "outcome")]
    + [T.StructField(name, T.LongType()) for name in ("bronze_rows", "silver_rows", "batch_id")]
    + [T.StructField("cleared", T.BooleanType())]
)


def read_outcomes(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """What became of every file that the stream has read."""
    return read_or_empty(spark, outcomes_dir, OUTCOME_SCHEMA)


def read_staging(spark: SparkSession, staging_dir: str, outcomes_dir: str) -> DataFrame:
    """The files that are still in staging."""
    cleared = read_outcomes(spark, outcomes_dir).where("cleared").select("path")
    return read_or_empty(spark, staging_dir, STAGED_SCHEMA).join(cleared, "path", "left_anti")


def convert_batch(files: DataFrame, bronze_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write a batch's bronze CSVs; return its bronze rows and the outcome of every file."""
    bronze, converted = convert_staged(files)
    write_bronze(bronze, bronze_dir)
    no_marks = silver_marks(files.sparkSession.createDataFrame([], SILVER_SCHEMA))  # so no snapshot is late
    return bronze, file_outcomes(converted, no_marks)


def start(
    spark: SparkSession,
    staging_dir: str,
    bronze_dir: str,
    outcomes_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start converting what lands in the table ``staging_dir``.

    ``then(bronze, batch_id)`` may load the batch's bronze rows further; its files are cleared
    only after it returns.
    """

    def batch(files: DataFrame, batch_id: int) -> None:
        bronze, outcomes = convert_batch(files, bronze_dir)
        if then:
            then(bronze, batch_id)
        write_batch(outcomes, outcomes_dir, batch_id)

    reader = spark.readStream.schema(STAGED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(staging_dir).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
