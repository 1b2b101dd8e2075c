"""Race results, arrival estimates and pace ratings on small hand-worked inputs."""

from datetime import datetime

import numpy as np
import pytest

from tests.sheet_builders import body_row, ordinary_sheet, to_rows
from tests.silver_builders import silver
from windward.operators import pace, results, sheets
from windward.schemas import BRONZE_COLUMNS

SHEET_SCHEMA = "file_name string, race string, row_idx int, cells array<string>"
BRONZE_SCHEMA = "file_name string, race string, " + ", ".join(f"{c} string" for c in BRONZE_COLUMNS)


def arrivals_sheet(*finishers, body=()):
    """A made-up sheet that opens with an arrivals table of (order, skipper, arrival)."""
    blank, footer = [None] * 21, [None, "footer"] + [None] * 19
    grid = [blank, blank, blank, [None, "Rank", "Nat", "Skipper", "Arrival date"] + [None] * 16, blank]
    grid += [[None, order, "FRA FRA 79", name + " Boat", when] + [None] * 16 for order, name, when in finishers]
    return grid + [[None, "Rank", "Nat", "Skipper", "Since 30 minutes"] + [None] * 16, blank, *body] + [footer] * 4


def sheet_table(spark, *files):
    rows = [r for name, grid in files for r in to_rows(name, grid)]
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def test_state_is_that_of_the_last_listing(spark):
    first = arrivals_sheet(("1", "Ana One", "02/11/2025 21:00:00"), body=[body_row(" ret ", "Bo Two")])
    last = arrivals_sheet(("2", "Ana One", "02/11/2025 20:30:00"), ("x", "Ana One", "soon"))
    table = sheet_table(
        spark,
        ("R-D_leaderboard_20251102_220000.xlsx", first),
        ("R-D_leaderboard_20251103_020000.xlsx", last),
        ("R-D_leaderboard (1).xlsx", ordinary_sheet()),
    )
    bronze = spark.createDataFrame(
        [("R-D_leaderboard_20251102_180000.csv", "R", "DNF", "FRA FRA 79", "Cy Three X", *[None] * 17),
         ("notes.csv", "R", "1", "FRA FRA 79", "Di Four X", *[None] * 17)],
        BRONZE_SCHEMA,
    )
    boat = {"nation": "FRA", "sail": "FRA 79"}
    typed = silver(
        spark, ("14", "Ana One", boat), ("14", "Bo Two", boat), ("14", "", boat),
        ("18", "Cy Three", boat), ("14", "Ed Five", boat | {"rank": "3", "nation": None}),
    )
    got = {r["sailor"]: tuple(r)[4:] for r in results.race_results(table, bronze, typed).collect()}
    assert got == {
        "Ana One": ("finished", "20251103_020000", "20251102_140000", 2, datetime(2025, 11, 2, 20, 30)),
        "Bo Two": ("retired", "20251102_220000", "20251102_140000", None, None),
        "Cy Three": ("not_finished", "20251102_180000", "20251102_180000", None, None),
        "Ed Five": ("racing", "20251102_140000", "20251102_140000", None, None),
    }


def test_arrival_estimates_are_scored_in_utc(spark):
    # Arrived at 21:00 French time, which is 20:00 UTC.
    table = sheet_table(spark, ("R-D_leaderboard_20251102_220000.xlsx", arrivals_sheet(("1", "Ana One", "02/11/2025 21:00:00"))))
    row = lambda hour, dtf, speed: (hour, "Ana One", {"nation": "FRA", "sail": "FRA 79", "dtf": dtf, "avg_speed_24h": speed})
    typed = silver(
        spark, row("10", 110.0, 10.0), row("10", 110.0, 10.0), row("14", 40.0, 10.0), row("18", 10.0, 10.0),
        row("06", 600.0, 20.0), row("12", 50.0, 0.0), row("13", float("nan"), 9.0), row("22", 5.0, 5.0),
    )
    got = {r["band"]: tuple(r)[2:] for r in results.eta_backtest(typed, sheets.arrival_table_rows(table)).collect()}
    # Errors within 500 miles: 1, -2 and -1 hours.
    assert got == {0: (1, 3, -1.0, 1.0), 500: (1, 1, 16.0, 16.0)}


@pytest.mark.parametrize("text", ["31/02/2025 10:00:00", "01/02/2025 24:00:00", "1/2/2025 10:00:00", "", None])
def test_invalid_arrival_times_are_null(spark, text):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(results.arrival_seconds("t")).first()[0] is None


def test_pace_is_the_least_squares_solution(spark):
    draw = np.random.default_rng(3)
    # Two groups of boats that share no snapshot; the first is a chain of overlapping pairs.
    seen = [(f"0{h}", f"B{b}") for h in range(9) for b in (h, h + 1)] + [(str(h), f"C{b}") for h in (10, 11, 12) for b in range(3)]
    speed = {k: float(draw.integers(2, 30)) for k in seen}
    rows = silver(spark, *[(h, b, {"speed_last_report": v}) for (h, b), v in speed.items()], ("10", "D", {}))
    boats, hours = sorted({b for _, b in seen}), sorted({h for h, _ in seen})
    matrix, want = np.zeros((len(seen) + 2, len(boats) + len(hours))), np.zeros(len(seen) + 2)
    for i, (h, b) in enumerate(seen):
        column = len(boats) + hours.index(h)
        matrix[i, [boats.index(b), column]], want[i] = 1, speed[h, b]
        matrix[len(seen) + (b[0] == "C"), column] += 1  # a group's conditions sum to zero over its reports
    exact = np.linalg.lstsq(matrix, want, rcond=None)[0]
    got = {r["sailor"]: r for r in pace.boat_pace_ratings(rows).collect()}
    assert sorted(got) == boats
    assert [got[b]["pace"] for b in boats] == pytest.approx(exact[: len(boats)].tolist(), abs=1e-6)
    assert got["C0"]["reports"] == 3


def test_no_reports_give_no_ratings(spark):
    assert pace.boat_pace_ratings(silver(spark, ("10", "A", {}))).isEmpty()
