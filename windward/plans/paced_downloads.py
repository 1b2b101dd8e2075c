"""Download pending snapshots at a pace that every source can bear.

Requests go out in turns.  In a turn each host gets at most ``per_host`` requests, for the
oldest snapshots that it has not been asked for yet, or else for those it refused longest
ago.  The log is read again only when a host's queue ends; until then the turns are known.
All hosts are asked side by side, and a turn's attempts and workbooks are written in
one commit before the next turn starts.  So a download that is stopped repeats at most
``per_host`` requests a host, whoever runs it again.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.operators.ingest import OK_STATUS, pending_snapshots
from windward.plans.downloads import DOWNLOAD_SCHEMA, LOG_COLUMNS
from windward.sources.http import fetch_snapshots, http_get
from windward.sources.tables import read_or_empty, stored

TURN_SCHEMA = T.StructType(DOWNLOAD_SCHEMA.fields + [T.StructField("host", T.StringType())])


def host_of(url: str) -> Column:
    """The URL's text between ``//`` and the next ``/`` in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(url, "//([^/]*)/", 1))


def read_turns(spark: SparkSession, download_dir: str) -> DataFrame:
    """All attempts so far, without the bytes; ``run`` numbers the turns from 0."""
    return read_or_empty(spark, download_dir, TURN_SCHEMA).drop("content")


def next_requests(work: DataFrame, turns: DataFrame, per_host: int = 1, patience: int | None = None) -> DataFrame:
    """All requests that are still due, with ``refusals``, how often each was refused before, and their ``turn`` from 1.

    A host's queue is ordered by snapshot key, then name; what it refused goes to its end.  So
    the turns stay right, whatever is refused, until the first host has been asked for its whole queue.
    """
    tried = turns.groupBy("file_name").agg(
        F.bool_or(F.col("http_status") == OK_STATUS).alias("landed"),
        F.count("*").alias("refusals"), F.max("run").alias("last_turn"), F.max_by("attempt_id", "run").alias("last_id"),
    )
    waiting = work.join(tried, "file_name", "left").where(~F.coalesce("landed", F.lit(False)))
    waiting = waiting.withColumn("refusals", F.coalesce("refusals", F.lit(0)))
    if patience is not None:
        waiting = waiting.where(F.col("refusals") < patience)
    queue = Window.partitionBy("host").orderBy(F.asc_nulls_first("last_turn"), "last_id", "file_ts", "file_name")
    turn = F.ceil(F.row_number().over(queue) / per_host).cast("int")
    return waiting.select("series_id", "file_ts", "url", "file_name", "host", "refusals", turn.alias("turn"))


def download_paced(
    manifest: DataFrame,
    log: DataFrame,
    download_dir: str,
    fetcher_after: Callable[[int], Callable] = lambda refusals: http_get,
    per_host: int = 1,
    pause: float = 300.0,
    patience: int | None = 5,
    wait: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Take turns until every pending snapshot has landed; return all attempts.

    ``log`` lists earlier downloads: what landed there is never requested.  ``fetcher_after``
    gives the fetcher for snapshots refused that many times.  A snapshot refused ``patience``
    times stays pending for a later log; ``pause`` is in seconds and passes between turns,
    also between the last turn before a stop and the first one after it.
    """
    spark = manifest.sparkSession
    once = pending_snapshots(manifest, log.select(*LOG_COLUMNS)).groupBy("file_name").agg(
        F.min("series_id").alias("series_id"), F.min("file_ts").alias("file_ts"), F.min("url").alias("url")
    )
    work = stored(once.withColumn("host", host_of("url")), "pending-downloads")
    first_id = (log.agg(F.max("attempt_id")).first()[0] or 0) + 1
    cores = spark.sparkContext.defaultParallelism
    last = F.max("run"), F.max("attempt_id"), F.unix_micros(F.max("attempted_at"))
    run, last_id, last_at = read_turns(spark, download_dir).agg(*last).first()
    while True:
        turns = read_turns(spark, download_dir)
        requests = stored(next_requests(work, turns, per_host, patience), "requests")
        steps = requests.groupBy("turn").agg(F.count_distinct("host").alias("hosts"), F.collect_set("refusals").alias("refusals"))
        steps = steps.orderBy("turn").collect()  # a row a turn
        if not steps:
            return turns
        for step in steps:
            if step.hosts < steps[0].hosts:
                break  # a queue has ended, and what it refused may be due again
            if last_at is not None:
                wait(max(0.0, last_at / 1e6 + pause - time.time()))
            due, fetched = requests.where(F.col("turn") == step.turn), None
            for n in sorted(step.refusals):
                some = fetch_snapshots(due.where(F.col("refusals") == n), fetcher_after(n), min(cores, step.hosts * per_host))
                fetched = some if fetched is None else fetched.unionByName(some)
            run, written = 0 if run is None else run + 1, Observation()
            new_id = F.monotonically_increasing_id() + F.lit((last_id or first_id - 1) + 1)
            turn = fetched.withColumns({"attempt_id": new_id, "host": host_of("url"), "run": F.lit(run)}).observe(
                written, F.max("attempt_id").alias("last_id"), F.unix_micros(F.max("attempted_at")).alias("last_at")
            )
            turn.write.mode("append").partitionBy("run").parquet(download_dir)
            last_id, last_at = written.get["last_id"], written.get["last_at"]
