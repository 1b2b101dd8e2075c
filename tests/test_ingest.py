import os

from pyspark.sql import functions as F
from windward.operators import ingest
from windward.operators.sheets import arrival_table_rows, retirements
from windward.sources.http import fetch_snapshots, landed_workbooks


def test_calendar_law(spark):
    rs = spark.createDataFrame(
        [(1, "R", "D", "t", "https://x.test/R-D_leaderboard_{}.xlsx", "20241110_100000", "20250308_070000", 4)],
        "series_id long, race string, division string, title string, url_template string, start_key string, end_key string, step_hours int",
    )
    m = ingest.fetch_manifest(rs)
    assert m.count() == 708
    assert m.agg(F.min("file_ts"), F.max("file_ts")).first() == ("20241110_100000", "20250308_060000")
    assert m.where("file_ts = '20241110_100000'").first()["file_name"] == "R-D_leaderboard_20241110_100000.xlsx"


def fake_fetcher(url):
    """Made-up server: the 14:00 snapshot fails, the others return bytes."""
    if "140000" in url:
        return 503, None, "unavailable"
    return 200, b"made-up workbook bytes", None


def test_failed_fetch_stays_pending(spark):
    manifest = spark.createDataFrame(
        [(1, f"20251102_{h}0000", f"https://x.test/R-D_leaderboard_20251102_{h}0000.xlsx",
          f"R-D_leaderboard_20251102_{h}0000.xlsx") for h in ("10", "14", "18")],
        "series_id long, file_ts string, url string, file_name string",
    )
    fetched = fetch_snapshots(manifest, fake_fetcher, parallelism=2).drop("content")
    attempts = fetched.withColumn("attempt_id", F.monotonically_increasing_id()).checkpoint()
    pending = ingest.pending_snapshots(manifest, attempts).collect()
    assert [r["file_ts"] for r in pending] == ["20251102_140000"] and pending[0]["failed_attempts"] == 1
    landed = landed_workbooks(fetch_snapshots(manifest, fake_fetcher, parallelism=2)).collect()
    assert sorted(r["path"] for r in landed) == ["staging/R-D_leaderboard_20251102_100000.xlsx", "staging/R-D_leaderboard_20251102_180000.xlsx"]
