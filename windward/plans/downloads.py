"""Repeated download runs that remember what they fetched.

All runs append to one table of attempts.  A row holds the attempt and, if it landed,
the workbook itself, so the log and the staged bytes are committed by the same write
and cannot disagree.  Reading the log leaves the bytes on disk (column pruning).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.operators.ingest import pending_snapshots
from windward.sources.http import FETCH_SCHEMA, fetch_snapshots, http_get, landed_workbooks
from windward.sources.tables import read_or_empty, stored

DOWNLOAD_SCHEMA = T.StructType(
    FETCH_SCHEMA.fields + [T.StructField("attempt_id", T.LongType()), T.StructField("run", T.IntegerType())]
)
LOG_COLUMNS = ["attempt_id", "file_name", "attempted_at", "http_status"]


def read_attempts(spark: SparkSession, download_dir: str) -> DataFrame:
    """The attempts of all runs, without the bytes."""
    return read_or_empty(spark, download_dir, DOWNLOAD_SCHEMA).drop("content")


def read_staging(spark: SparkSession, download_dir: str) -> DataFrame:
    """The workbooks that landed, as a staging listing."""
    return landed_workbooks(read_or_empty(spark, download_dir, DOWNLOAD_SCHEMA))


def download_pending(
    manifest: DataFrame, log: DataFrame, download_dir: str, fetcher: Callable = http_get
) -> int | None:
    """Request every snapshot once that neither ``log`` nor an earlier run has landed.

    A file listed under several URLs is requested by the smallest.  Returns the number
    of the run, or None if nothing was pending.
    """
    spark = manifest.sparkSession
    earlier = read_attempts(spark, download_dir)
    seen = log.select(*LOG_COLUMNS).unionByName(earlier.select(*LOG_COLUMNS))
    entry = F.struct("url", "series_id", "file_ts")
    once = pending_snapshots(manifest, seen).groupBy("file_name").agg(F.min(entry).alias("e"))
    work = stored(once.select("e.*", "file_name"), "pending-downloads")
    if work.isEmpty():
        return None
    last_id = seen.agg(F.max("attempt_id")).first()[0] or 0
    run = (earlier.agg(F.max("run")).first()[0] or 0) + 1
    fetched = fetch_snapshots(work, fetcher).withColumn(
        "attempt_id", F.monotonically_increasing_id() + F.lit(last_id + 1)
    )
    fetched.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(download_dir)
    return run


def catch_up(
    manifest: DataFrame,
    log: DataFrame,
    download_dir: str,
    fetcher_of_run: Callable[[int], Callable] = lambda attempt: http_get,
    patience: int = 3,
) -> DataFrame:
    """Repeat download runs until every pending snapshot has landed; return all attempts.

    ``fetcher_of_run`` gives the fetcher of this call's first, second, ... run.  A source
    that is down ends the call: after ``patience`` runs in a row that land nothing, what
    is left stays pending for the next call.
    """
    spark = manifest.sparkSession
    started, fruitless = 0, 0
    while fruitless < patience:
        started += 1
        run = download_pending(manifest, log, download_dir, fetcher_of_run(started))
        if run is None:
            break
        landed = read_attempts(spark, download_dir).where((F.col("run") == run) & F.col("n_bytes").isNotNull())
        fruitless = fruitless + 1 if landed.isEmpty() else 0
    return read_attempts(spark, download_dir)
