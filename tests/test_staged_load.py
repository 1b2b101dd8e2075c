"""The load of staged workbooks, and download runs against a made-up source."""

from datetime import datetime

import pytest

from tests.sheet_builders import ordinary_sheet, xlsx_bytes
from windward.config import run_dir
from windward.operators.bronze_typing import bronze_to_silver
from windward.operators.ingest import fetch_manifest
from windward.operators.staging import convert_workbooks, staging_inventory
from windward.plans import downloads, staged_load
from windward.schemas import SILVER_SCHEMA

NAME = "staging/R-D_leaderboard_20251102_{}0000{}"


@pytest.fixture(scope="module")
def listing(spark):
    book = xlsx_bytes(ordinary_sheet(3))
    files = {
        NAME.format("06", ".xlsx"): xlsx_bytes(ordinary_sheet(1)),
        NAME.format("10", ".xlsx"): book,
        NAME.format("14", ".xlsx"): xlsx_bytes(ordinary_sheet(2)),
        NAME.format("14", " (1).xlsx"): book,
        NAME.format("18", ".xlsx"): book[: len(book) // 2],  # made-up truncated archive
        NAME.format("22", ".xlsx"): xlsx_bytes([]),  # made-up workbook with an empty sheet
        NAME.format("22", ".XLSX"): book,
        "staging/README.txt": b"made-up note",
    }
    rows = [(path, datetime(2025, 11, 3), len(body), body) for path, body in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


@pytest.fixture(scope="module")
def history(spark, listing):
    """Silver that holds the 06:00 snapshot only."""
    return bronze_to_silver(convert_workbooks(listing.where("path LIKE '%_060000.xlsx'")))


EXPECTED = {
    NAME.format("06", ".xlsx"): ("late", 1, 0, True),
    NAME.format("10", ".xlsx"): ("loaded", 3, 3, True),
    NAME.format("14", ".xlsx"): ("loaded", 2, 2, True),
    NAME.format("14", " (1).xlsx"): ("no_key", 3, 0, True),
    NAME.format("18", ".xlsx"): ("unreadable", 0, 0, False),
    NAME.format("22", ".xlsx"): ("rejected", 0, 0, False),
    NAME.format("22", ".XLSX"): ("ignored", 0, 0, False),
    "staging/README.txt": ("ignored", 0, 0, False),
}


def outcomes(report):
    return {r["path"]: (r["outcome"], r["bronze_rows"], r["silver_rows"], r["cleared"]) for r in report.collect()}


def test_first_load_into_an_empty_silver(spark, listing):
    load = staged_load.load_staged_snapshots(listing, spark.createDataFrame([], SILVER_SCHEMA), run_dir(spark, "first"))
    assert load.report.where("outcome = 'loaded'").count() == 3
    empty = staged_load.load_staged_snapshots(
        listing.where("path LIKE '%.txt'"), spark.createDataFrame([], SILVER_SCHEMA), run_dir(spark, "nothing")
    )
    assert empty.waterlines.isEmpty() and empty.staging.count() == 1


def test_inventory_tells_an_empty_sheet_from_a_damaged_archive(listing):
    readable = {r["path"]: r["readable"] for r in staging_inventory(listing).collect()}
    assert readable[NAME.format("22", ".xlsx")] is True and readable[NAME.format("18", ".xlsx")] is False
    assert readable[NAME.format("22", ".XLSX")] is False


def flaky_source(run):
    """A made-up source that refuses the 14:00 snapshot in its first run."""

    def get(url):
        return (503, None, "busy") if run == 1 and "_140000" in url else (200, url.encode(), None)

    return get


def test_downloads_never_fetch_a_landed_snapshot_again(spark):
    series = spark.createDataFrame(
        [(1, "https://x.test/R-D_leaderboard_{}.xlsx", "20251102_100000", "20251102_220000", 4)],
        "series_id long, url_template string, start_key string, end_key string, step_hours int",
    )
    log = spark.createDataFrame(
        [(7, "R-D_leaderboard_20251102_100000.xlsx", datetime(2025, 11, 2), 200),
         (8, "R-D_leaderboard_20251102_180000.xlsx", datetime(2025, 11, 2), None)],
        "attempt_id long, file_name string, attempted_at timestamp, http_status int",
    )
    folder = run_dir(spark, "downloads")
    attempts = downloads.catch_up(fetch_manifest(series), log, folder, flaky_source).collect()
    got = sorted((r["run"], r["file_ts"][9:11], r["http_status"]) for r in attempts)
    assert got == [(1, "14", 503), (1, "18", 200), (1, "22", 200), (2, "14", 200)]
    ids = [r["attempt_id"] for r in attempts]
    assert len(set(ids)) == 4 and min(ids) > 8
    assert downloads.download_pending(fetch_manifest(series), log, folder, flaky_source(1)) is None
    assert downloads.read_staging(spark, folder).select("path").distinct().count() == 3


def test_a_source_that_is_down_ends_the_call(spark):
    series = spark.createDataFrame(
        [(1, "https://x.test/R-D_leaderboard_{}.xlsx", "20251102_100000", "20251102_100000", 4)],
        "series_id long, url_template string, start_key string, end_key string, step_hours int",
    )
    log = spark.createDataFrame([], "attempt_id long, file_name string, attempted_at timestamp, http_status int")
    down = lambda run: lambda url: (None, None, "made-up timeout")
    attempts = downloads.catch_up(fetch_manifest(series), log, run_dir(spark, "down"), down, patience=2)
    assert attempts.count() == 2
