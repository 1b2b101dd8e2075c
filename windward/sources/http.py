"""Bulk download of snapshot URLs on the executors.

URLs are spread over ``parallelism`` tasks; each task fetches its URLs
with a timeout and records one attempt row per URL: status, size, error
and the body.  Only HTTP 200 counts as landed; anything else (including
no response) is recorded and leaves the snapshot pending.  Task retries
repeat requests, so write the result once before using it twice.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OK_STATUS = 200

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("file_ts", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def http_get(url: str, timeout: float = 30.0) -> tuple[int | None, bytes | None, str | None]:
    """GET ``url``: ``(status, body, error)``; status is None with no response."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read(), None
    except urllib.error.HTTPError as e:
        return e.code, None, str(e)
    except Exception as e:  # no response: DNS, connection or timeout failure
        return None, None, f"{type(e).__name__}: {e}"


def fetch_snapshots(pending: DataFrame, fetcher: Callable = http_get, parallelism: int | None = None) -> DataFrame:
    """Fetch every pending ``(series_id, file_ts, url, file_name)`` row once.

    ``parallelism`` is the number of simultaneous requests, by default one per core of the cluster.
    A task that is retried repeats its requests; :mod:`windward.plans.paced_downloads` bounds how many.
    """

    def fetch(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = {f.name: [] for f in FETCH_SCHEMA.fields}
                started = dt.datetime.now(dt.timezone.utc)
                status, body, error = fetcher(row.url)
                landed = status == OK_STATUS
                out["series_id"].append(row.series_id)
                out["file_ts"].append(row.file_ts)
                out["url"].append(row.url)
                out["file_name"].append(row.file_name)
                out["attempted_at"].append(pd.Timestamp(started))
                out["http_status"].append(status)
                out["error"].append(None if landed else (error or f"HTTP {status}"))
                out["n_bytes"].append(len(body) if landed and body is not None else None)
                out["content"].append(body if landed else None)
                yield pd.DataFrame(out)  # one body at a time in memory

    cols = pending.select("series_id", "file_ts", "url", "file_name")
    return cols.repartition(parallelism or pending.sparkSession.sparkContext.defaultParallelism).mapInPandas(fetch, FETCH_SCHEMA)


def landed_workbooks(fetched: DataFrame) -> DataFrame:
    """Successful fetches as staging rows ``(path, modification_time, length, content)``."""
    return fetched.where(F.col("http_status") == OK_STATUS).select(
        F.concat(F.lit("staging/"), F.col("file_name")).alias("path"),
        F.col("attempted_at").alias("modification_time"),
        F.col("n_bytes").alias("length"),
        "content",
    )
