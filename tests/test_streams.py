"""Streams give the rows of their batch counterparts, whatever order snapshots arrive in."""

import datetime as dt

from tests.silver_builders import silver
from windward.streaming import fetch_monitor


def rows_of(df):
    return sorted(map(str, df.collect()))


def caught_up(query):
    query.awaitTermination()
    assert query.exception() is None


def test_attempts_shipped_twice_count_once(spark, tmp_path):
    at = lambda hour: dt.datetime(2025, 11, 2, hour, 30, tzinfo=dt.timezone.utc)
    attempt = lambda i, hour, status: (i, 1, "k", "u", "f", at(hour), status, None, None)
    source, out = str(tmp_path / "source"), str(tmp_path / "counts")
    for batch in ([attempt(1, 10, 200), attempt(2, 10, None)], [attempt(1, 10, 200), attempt(3, 11, 404)], [attempt(4, 10, 200)]):
        spark.createDataFrame(batch, fetch_monitor.ATTEMPT_SCHEMA).write.mode("append").parquet(source)
        caught_up(fetch_monitor.start(spark, source, out, str(tmp_path / "c")))
    counts = fetch_monitor.read_counts(spark, out).selectExpr("hour(window_start)", "outcome", "attempts")
    assert sorted(map(tuple, counts.collect())) == [(10, "200", 2), (10, "no response", 1), (11, "404", 1)]
