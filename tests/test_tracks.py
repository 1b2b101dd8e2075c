"""Tracks and calendar reports on small hand-worked inputs."""

from datetime import datetime

import pytest

from tests.silver_builders import silver
from windward.operators import ingest, tracks


def test_leg_along_the_equator(spark):
    rows = silver(
        spark,
        ("10", "Ana", {"latitude": 0.0, "longitude": 0.0, "dtf": 100.0}),
        ("14", "Ana", {"latitude": float("nan")}),
        ("18", "Ana", {"latitude": 0.0, "longitude": 1.0, "dtf": 60.0}),
        ("18", "Bo", {}),
    )
    (leg,) = tracks.track_legs(rows).collect()
    assert (leg["from_ts"], leg["to_ts"], leg["hours"]) == ("20251102_100000", "20251102_180000", 8.0)
    assert leg["distance_nm"] == pytest.approx(60, abs=0.1) and leg["speed"] == pytest.approx(7.5, abs=0.02)
    assert leg["dtf_rate"] == 5.0
    assert tracks.position_jumps(rows).isEmpty() and tracks.position_jumps(rows, max_knots=7).count() == 1


def test_hourly_positions_cross_the_date_line(spark):
    rows = silver(
        spark, ("10", "Ana", {"latitude": 0.0, "longitude": 179.0}), ("14", "Ana", {"latitude": 4.0, "longitude": -179.0})
    )
    got = sorted((r["ts"].hour, r["latitude"], r["longitude"], r["observed"]) for r in tracks.interpolate_positions(rows).collect())
    assert got == [
        (10, 0.0, 179.0, True), (11, 1.0, 179.5, False), (12, 2.0, -180.0, False), (13, 3.0, -179.5, False), (14, 4.0, -179.0, True)
    ]


@pytest.fixture
def manifest(spark):
    """Six slots of one series, 02:00 to 22:00."""
    series = spark.createDataFrame(
        [(1, "https://x.test/R-D_leaderboard_{}.xlsx", "20251102_020000", "20251102_220000", 4)],
        "series_id long, url_template string, start_key string, end_key string, step_hours int",
    )
    return ingest.fetch_manifest(series)


def test_gaps_and_next_snapshots(spark, manifest):
    log = spark.createDataFrame(
        [(i, f"R-D_leaderboard_20251102_{hour}0000.xlsx", datetime(2025, 11, 3), status)
         for i, (hour, status) in enumerate([("02", 200), ("06", 503), ("14", 200), ("14", 200)])],
        "attempt_id long, file_name string, attempted_at timestamp, http_status int",
    )
    gaps = ingest.snapshot_gaps(manifest, log).collect()
    assert sorted((g["gap_start"][9:11], g["gap_end"][9:11], g["slots"]) for g in gaps) == [("06", "10", 2), ("18", "22", 2)]
    queue = ingest.next_snapshots(ingest.pending_snapshots(manifest, log), 3).collect()
    assert [(q["position"], q["file_ts"][9:11]) for q in sorted(queue)] == [(1, "06"), (2, "10"), (3, "18")]


def test_url_list_is_reconciled_with_the_manifest(spark, manifest):
    urls = [r["url"] for r in manifest.orderBy("file_ts").collect()]
    lines = [urls[0], urls[0] + " \r", "  ", urls[1], "https://x.test/stray.xlsx"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r["url"]: (r["list_lines"], r["status"]) for r in ingest.reconcile_url_list(table, manifest).collect()}
    assert got == {
        urls[0]: (2, "duplicate"),
        urls[1]: (1, "ok"),
        "https://x.test/stray.xlsx": (1, "not_in_manifest"),
    } | {u: (0, "missing_from_list") for u in urls[2:]}
