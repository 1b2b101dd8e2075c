import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.functions.cells import clean_cell, clean_label
from windward.functions.keys import key_in_name, key_epoch_seconds, snapshot_key, snapshot_time
from windward.functions.parsers import (
    NameOverride,
    nation_code,
    parse_coordinate,
    parse_heading,
    parse_measure,
    report_time,
    sail_number,
    sailor_name,
    team_name,
)


def one_column(spark, values, fn, dtype=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("46°30.00'N", 46.5),
        ("12°15.00'S", -12.25),
        ("001°45.00'W", -1.75),
        ("120°07.50'E", 120.125),
        ("12°15.00's", 12.25),
        ("12°15,50'N", 12.25),
        ("12°15'30\"N", 12.25),
        ("95°90.00'N", 96.5),
        ("-12°15.00'N", -11.75),
    ],
)
def test_coordinates(spark, text, expected):
    assert one_column(spark, [text], parse_coordinate)[0] == pytest.approx(expected, abs=1e-5)


def test_coordinate_negative_zero_and_nan(spark):
    got = one_column(spark, ["00°00.00'S", None, "", "46.5", "46°", "46° 30.00'N", "x°30.00'N", "46°1.2.3'N"], parse_coordinate)
    assert got[0] == 0.0 and math.copysign(1, got[0]) == -1
    assert all(math.isnan(v) for v in got[1:])


def test_coordinate_null_option(spark):
    got = one_column(spark, ["x"], lambda c: parse_coordinate(c, invalid="null"))
    assert got == [None]


def test_coordinate_single_precision(spark):
    import numpy as np

    text = "47°59.99'N"
    want = np.float32(47) + np.float32(np.float32(59.99) / np.float32(60))
    assert one_column(spark, [text], parse_coordinate)[0] == pytest.approx(float(want), rel=0, abs=0)


def test_headings(spark):
    got = one_column(spark, ["245°", "007°", "245.9°", "-10°", "400°", "°", "NE", None, " 12 °", "99999999999°"], parse_heading)
    assert got == [245, 7, 245, -10, 400, None, None, None, 12, None]


def test_measures(spark):
    got = one_column(spark, ["12.5 kts", "-3.5 kts", "12,5 kts", "1,234.5 nm", "12.5 kts.", "kts", None, "."], parse_measure)
    assert got[:4] == pytest.approx([12.5, 3.5, 125.0, 1234.5])
    assert got[4:] == [None, None, None, None]


def test_names(spark):
    rows = [
        "Ana Roux Blue Horizon",
        "Jean Le Cam Team Alpha",
        "Denis Van Weynbergh Team Beta",
        "Jean Leroy Sea Fox",
        "Solo",
        None,
        "A  B C",
    ]
    sailors = one_column(spark, rows, sailor_name)
    teams = one_column(spark, rows, team_name)
    assert sailors == ["Ana Roux", "Jean Le Cam", "Denis Van Weynbergh", "Jean Le Cam", "Solo", "", "A "]
    assert teams == ["Blue Horizon", "Team Alpha", "Team Beta", "Sea Fox", "", "", "B C"]


def test_name_overrides_as_data(spark):
    cut_at_19 = (NameOverride("Denis Van", "Denis Van Weynbergh", "Denis Van", 19),)
    assert one_column(spark, ["Denis Van Weynbergh Team Beta"], lambda c: team_name(c, cut_at_19)) == ["h Team Beta"]
    assert one_column(spark, ["Jean Le Cam X"], lambda c: sailor_name(c, ())) == ["Jean Le"]


def test_nation_and_sail(spark):
    rows = ["FRA FRA 79", "GBR GBR99", "SUI SUI 7 X", "FRA", None]
    assert one_column(spark, rows, nation_code) == ["FRA", "GBR", "SUI", "FRA", None]
    assert one_column(spark, rows, sail_number) == ["FRA 79", "GBR99", "SUI 7", "", ""]


def test_report_time(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [("a_leaderboard_20241110_100000.csv", "14:30 FR"), ("a_leaderboard_20241110_100000.csv", "n/a"),
         ("a_leaderboard_20241110_100000.csv", None), ("a_leaderboard_20241110_100000.csv", "9:30 FR"),
         ("notes.csv", "14:30 FR"), ("a_leaderboard_20241110_100000.csv", "23:59")],
        "f string, t string",
    )
    got = [r[0] for r in df.select(report_time("f", "t")).collect()]
    assert got == [datetime(2024, 11, 10, 14, 30), None, None, None, None, datetime(2024, 11, 10, 23, 59)]


def test_keys(spark):
    names = ["x_leaderboard_20241110_100000.csv", "notes.csv", "a_leaderboard_20241110_100000 (1).csv", "A_leaderboard_20241110_100000.CSV"]
    assert one_column(spark, names, key_in_name) == ["20241110_100000", None, None, None]
    df = spark.createDataFrame([("20241110_100000",), ("bad",)], "k string")
    r = df.select(snapshot_key(snapshot_time("k")), key_epoch_seconds("k")).collect()
    assert r[0][0] == "20241110_100000" and r[0][1] == 1731232800
    assert r[1][0] is None and r[1][1] is None


def test_clean_cell(spark):
    rows = ["a\r\nb", "a\n\nb", "\ta ", "NA", "  ", None, "\x1ca b\x1f", "n/a "]
    assert one_column(spark, rows, clean_cell) == ["a b", "a  b", "a", None, None, None, "a b", "n/a"]
    assert one_column(spark, ["Rang\r\n\nRank ", "NA", "  "], clean_label) == ["Rang Rank", "NA", None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_parsers_never_throw(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select(parse_coordinate("x"), parse_heading("x"), parse_measure("x"), clean_cell("x"), sailor_name("x")).collect()
    assert len(rows) == len(texts)


@settings(max_examples=25, deadline=None)
@given(
    st.integers(min_value=0, max_value=89),
    st.integers(min_value=0, max_value=59),
    st.integers(min_value=0, max_value=99),
    st.sampled_from("NSEW"),
)
def test_coordinate_round_trip(spark, deg, minute, hundredths, hemi):
    text = f"{deg:02d}°{minute:02d}.{hundredths:02d}'{hemi}"
    value = one_column(spark, [text], parse_coordinate)[0]
    expected = (deg + (minute + hundredths / 100) / 60) * (-1 if hemi in "SW" else 1)
    assert value == pytest.approx(expected, abs=1e-4)
