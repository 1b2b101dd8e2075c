from pyspark.sql import types as T

from tests.sheet_builders import body_row, ordinary_sheet, to_rows
from windward.operators import sheets
from windward.schemas import SHEET_ROW_SCHEMA


def frame(spark, rows):
    df = spark.createDataFrame(rows, SHEET_ROW_SCHEMA)
    return {r["file_name"]: r.asDict() for r in sheets.sheet_frames(df).collect()}, df


def test_layouts(spark):
    ordinary = ordinary_sheet(3)
    arrivals = ordinary_sheet(0)[:3] + [[None, "Date d'ARRIVÉE"] + [None] * 19, [None] * 21,
                                        [None, "1", "FRA 1", "Fin One", "01/01 10:00"] + [None] * 16,
                                        [None, "2", "FRA 2", "Fin Two", "01/01 11:00"] + [None] * 16, [None] * 21]
    arrivals += ordinary_sheet(3)[3:]
    no_marker = ordinary_sheet(3, marker="Heure", row3_text="Arrival date")
    late_marker = ordinary_sheet(3, marker="Heure")
    late_marker[6][5] = "Since 30 minutes"
    short = ordinary_sheet(0)[:4] + [[None] * 21 for _ in range(5)]
    rows = (
        to_rows("o.xlsx", ordinary) + to_rows("a.xlsx", arrivals) + to_rows("n.xlsx", no_marker)
        + to_rows("l.xlsx", late_marker) + to_rows("s.xlsx", short)
    )
    frames, df = frame(spark, rows)
    assert (frames["o.xlsx"]["header_row"], frames["o.xlsx"]["body_first"], frames["o.xlsx"]["body_last"]) == (3, 5, 7)
    assert frames["a.xlsx"]["arrival_layout"] and frames["a.xlsx"]["header_row"] == 8
    assert (frames["a.xlsx"]["body_first"], frames["a.xlsx"]["body_last"]) == (10, 12)
    assert frames["n.xlsx"]["arrival_layout"] and not frames["n.xlsx"]["marker_found"] and frames["n.xlsx"]["header_row"] == 3
    assert not frames["l.xlsx"]["arrival_layout"] and not frames["l.xlsx"]["marker_found"] and frames["l.xlsx"]["header_row"] == 3
    assert frames["s.xlsx"]["status"] == "no_body"
    bronze = sheets.sheets_to_bronze(df).collect()
    per_file = {}
    for r in bronze:
        per_file.setdefault(r["file_name"], []).append(r)
    assert sorted(per_file) == ["a.csv", "l.csv", "n.csv", "o.csv"]
    o = sorted(per_file["o.csv"], key=lambda r: r["line_no"])
    assert [r["line_no"] for r in o] == [0, 1, 2]
    assert o[0]["nationality_sail"] == "FRA FRA 79" and o[0]["skipper_boat"] == "Skip0 Per0 Boat X"
    arrivals_out = sheets.arrival_table_rows(df).collect()
    assert sorted((r["row_idx"], r["finish_order"]) for r in arrivals_out) == [(5, 1), (6, 2)]


def test_ranks_widths_and_conflicts(spark):
    grid = ordinary_sheet(6)
    grid[5][1], grid[6][1], grid[7][1], grid[8][1] = "RET", " DNF ", "ret", None
    grid[9][1] = "ARV"
    grid.insert(8, [None] * 21)  # a blank row inside the body
    wide = ordinary_sheet(2)
    wide[5] = wide[5] + ["extra"]
    narrow = [row[:20] for row in ordinary_sheet(2)]
    conflict = to_rows("c.xlsx", ordinary_sheet(2)) + [("c.xlsx", "R", 5, body_row("9", "Other Boat"))]
    rows = to_rows("r.xlsx", grid) + to_rows("w.xlsx", wide) + to_rows("n.xlsx", narrow) + conflict
    rows += to_rows("r.xlsx", grid)  # decoded twice: identical rows count once
    frames, df = frame(spark, rows)
    assert frames["w.xlsx"]["status"] == "too_wide" and frames["w.xlsx"]["width"] == 21
    assert frames["c.xlsx"]["status"] == "conflict"
    assert frames["n.xlsx"]["status"] == "ok" and frames["n.xlsx"]["width"] == 19
    out = sheets.sheets_to_bronze(df)
    r = sorted(out.where("file_name = 'r.csv'").collect(), key=lambda x: x["line_no"])
    assert [x["rank"] for x in r] == ["ret", None, None, "6"]
    assert r[1]["skipper_boat"] is None  # the blank row survives as an all-null row
    n = out.where("file_name = 'n.csv'").collect()
    assert all(x["dtl"] is None and x["dtf"] is not None for x in n)
    rejected = {x["file_name"]: x["reason"] for x in sheets.rejected_sheets(df).collect()}
    assert rejected == {"w.xlsx": "too_wide", "c.xlsx": "conflict"}


def test_retirements_and_labels(spark):
    g1 = ordinary_sheet(3)
    g1[5][1] = " RET "
    g2 = ordinary_sheet(3)
    g2[5][1] = "ret"
    rows = to_rows("R-D_leaderboard_20251102_100000.xlsx", g1) + to_rows("R-D_leaderboard_20251102_140000.xlsx", g2)
    df = spark.createDataFrame(rows, SHEET_ROW_SCHEMA)
    ret = sheets.retirements(df).collect()
    assert len(ret) == 1
    assert (ret[0]["code"], ret[0]["first_file_ts"], ret[0]["last_file_ts"], ret[0]["files"]) == (
        "RET", "20251102_100000", "20251102_140000", 2)
    labels = sheets.sheet_header_labels(df).collect()[0]["labels"]
    assert labels[:4] == ["Rank", "Nat", "Skipper", "Since 30 minutes"] and len(labels) == 20


def test_clean_cells_keeps_length(spark):
    df = spark.createDataFrame([("f", "R", 0, [None, "NA", " a\r\nb "])], SHEET_ROW_SCHEMA)
    assert sheets.clean_sheet_cells(df).collect()[0]["cells"] == [None, None, "a b"]


def test_schema_types(spark):
    assert isinstance(SHEET_ROW_SCHEMA["cells"].dataType, T.ArrayType)


def test_only_wide_sheets_are_framed_and_only_once(spark, monkeypatch):
    wide = [row + ["x"] for row in ordinary_sheet(2)]
    wide[3][20] = "DTL"
    rows = to_rows("R-D_leaderboard_20251102_100000.xlsx", wide) + to_rows("R-D_leaderboard_20251102_140000.xlsx", ordinary_sheet(2))
    framed, frame_rows = [], sheets.framed_rows
    monkeypatch.setattr(sheets, "framed_rows", lambda df: framed.append(df) or frame_rows(df))
    bronze, rejected = sheets.wide_sheets_to_bronze(spark.createDataFrame(rows, SHEET_ROW_SCHEMA))
    assert bronze.count() == 2 and rejected.isEmpty()
    assert [{r.file_name[-15:-13] for r in df.collect()} for df in framed] == [{"10"}]
    assert len(bronze.inputFiles()) and all("wide-sheets" in f for f in bronze.inputFiles())
