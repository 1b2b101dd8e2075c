"""Summaries and quality checks of silver on small hand-worked inputs."""

from datetime import date, datetime

import pytest

from tests.silver_builders import FILE, silver
from windward.operators import bronze_typing, ingest, maintenance, summaries, tracks
from windward.schemas import BRONZE_COLUMNS, MEASURE_COLUMNS

NAN = float("nan")


def test_day_of_a_boat(spark):
    first = ("10", "Ana", {"speed_last_report": 10.0, "speed_24h": 11.0, "dtf": 100.0, "distance_last_report": 40.0})
    second = ("14", "Ana", {"speed_last_report": NAN, "speed_24h": 12.0, "dtf": 60.0, "distance_last_report": 20.0})
    (row,) = summaries.boat_daily_summary(silver(spark, first, first, second)).collect()
    assert tuple(row)[-6:] == (date(2025, 11, 2), 2, 10.0, 12.0, 60.0, 60.0)


def test_nations_with_subtotals(spark):
    rows = silver(
        spark,
        ("10", "Ana", {"nation": "FRA", "speed_last_report": 8.0}),
        ("14", "Ana", {"nation": "FRA", "speed_last_report": 10.0}),
        ("10", "Bo", {"nation": "GBR", "speed_last_report": 3.0}),
        ("10", "Cy", {"nation": None}),
    )
    assert set(map(tuple, summaries.nation_summary(rows).collect())) == {
        ("nation", "R", "FRA", 1, 2, 9.0), ("nation", "R", "GBR", 1, 1, 3.0), ("nation", "R", None, 1, 1, None),
        ("race", "R", None, 3, 4, 7.0), ("all", None, None, 3, 4, 7.0),
    }


def test_headings_by_sector(spark):
    headings = [0, 29, 30, 360, None]
    rows = silver(spark, *[("10", str(i), {"heading_last_report": h}) for i, h in enumerate(headings)])
    assert set(map(tuple, summaries.heading_rose(rows).collect())) == {
        ("R-D", 0, 2, 0.5), ("R-D", 30, 1, 0.25), ("R-D", -1, 1, 0.25)
    }


def test_speeds_and_numbers_of_boats(spark):
    rows = silver(spark, *[("10", str(i), {"speed_last_report": float(i)}) for i in range(1, 101)], ("14", "1", {}))
    assert [tuple(r) for r in summaries.speed_percentiles(rows).collect()] == [("R-D", 100, 50.0, 90.0, 99.0)]
    (row,) = summaries.approx_distinct_boats(rows).collect()
    assert (row["race"], row["reports"]) == ("R", 101) and row["boats_estimate"] == pytest.approx(100, abs=3)


def test_registry_shows_the_current_team(spark):
    rows = silver(spark, ("10", "Ana", {"team": "Old"}), ("14", "Ana", {"team": "New"}), ("14", "Ana", {"team": "New"}))
    (row,) = summaries.boat_registry(rows).collect()
    assert tuple(row)[-5:] == ("R", "20251102_100000", "20251102_140000", 2, "New")


def test_values_out_of_range(spark):
    rows = silver(
        spark,
        ("10", "Ana", {"latitude": 91.0, "heading_last_report": 360}),
        ("10", "Bo", {"longitude": -180.5}),
        ("10", "Cy", {"latitude": NAN, "longitude": 180.0, "heading_last_report": 359}),
    )
    got = {r["sailor"]: r["checks"] for r in maintenance.value_range_violations(rows).collect()}
    assert got == {"Ana": ["latitude", "heading"], "Bo": ["longitude"]}


def test_report_clocks(spark):
    """A snapshot at 10:00 UTC is at 11:00 in Paris in winter."""
    clock = lambda hour: {"time_in_france": datetime(2025, 11, 2, hour)}
    rows = silver(spark, ("10", "Ana", clock(14)), ("10", "Bo", clock(15)), ("10", "Cy", clock(7)), ("10", "Di", {}))
    got = {r["sailor"]: r["hours_off"] for r in maintenance.report_time_anomalies(rows).collect()}
    assert got == {"Bo": 4.0, "Cy": -4.0}


def test_repeated_rows_and_missing_values(spark):
    one, other = ("10", "Ana", {"latitude": NAN, "dtf": 5.0}), ("10", "Bo", {})
    rows = silver(spark, one, one, other, ("14", "Ana", {"file_ts": "20251399_140000"}))
    assert [tuple(r) for r in maintenance.duplicate_snapshots(rows).collect()] == [(FILE.format("10"), 3, 2, 1)]
    trend = {r["day"]: tuple(r)[2:] for r in maintenance.quality_trend(rows).collect()}
    measures = 2 * len(MEASURE_COLUMNS)
    assert trend == {date(2025, 11, 2): (2, 0.25, pytest.approx(1 - 1 / measures)), None: (1, 0.0, 1.0)}


def test_published_distance_against_positions(spark):
    rows = [("10", s, {"latitude": 0.0, "longitude": 0.0}) for s in ("Ana", "Bo")]
    rows += [("14", s, {"latitude": 0.0, "longitude": 1.0, "distance_last_report": d}) for s, d in (("Ana", 120.0), ("Bo", 61.0))]
    (row,) = tracks.distance_consistency(silver(spark, *rows)).collect()
    assert row["sailor"] == "Ana" and row["ratio"] == pytest.approx(2, abs=0.01)


def test_values_that_typing_cannot_read(spark):
    columns = ["file_name", "race", *BRONZE_COLUMNS]
    rows = [dict.fromkeys(columns, "?") | {"file_name": name} for name in (FILE.format("10"), "stray.csv")]
    rows.append(rows[0] | {"latitude": "46°30.00'N", "dtf": "12.5 nm"})
    bronze = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    (row,) = bronze_typing.parse_quality(bronze).collect()
    assert (row["file_ts"], row["rows"], row["nan_latitude"], row["nan_longitude"]) == ("20251102_100000", 2, 1, 2)
    assert row["null_measures"] == 2 * len(MEASURE_COLUMNS) - 1 and row["null_time"] == 2


def test_snapshots_at_each_stage(spark):
    series = spark.createDataFrame(
        [(1, "R", "D", "https://x.test/R-D_leaderboard_{}.xlsx", "20251102_020000", "20251102_220000", 4),
         (2, "R", "E", "https://x.test/R-E_leaderboard_{}.xlsx", "20251102_020000", "20251102_020000", 4)],
        "series_id long, race string, division string, url_template string, start_key string, end_key string, step_hours int",
    )
    names = lambda extension, *hours: [f"R-D_leaderboard_20251102_{h}0000.{extension}" for h in hours]
    table = lambda column, values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    log = spark.createDataFrame(
        list(zip(names("xlsx", "02", "06", "06", "10"), [200, 200, 200, 503])), "file_name string, http_status int"
    )
    got = ingest.snapshot_completeness(
        series, log,
        table("path", ["staging/" + n for n in names("xlsx", "02", "06")] + ["staging/notes.txt"]),
        table("file_name", names("xlsx", "02", "02")),
        table("file_name", names("csv", "02", "06", "10")),
        table("file_name", names("csv", "02", "02", "06")),
    )
    assert sorted(map(tuple, got.collect())) == [(1, "R-D", 6, 2, 2, 1, 3, 2), (2, "R-E", 1, 0, 0, 0, 0, 0)]
