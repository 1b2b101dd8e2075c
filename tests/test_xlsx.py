from windward.sources import xlsx
import pandas as pd
from tests.sheet_builders import ordinary_sheet, xlsx_bytes
from windward.operators.staging import convert_workbooks, staging_inventory
from windward.sources.xlsx import decode_workbook, decode_workbooks


def test_decode_grid_shared_and_inline():
    grid = [[None, "T"], [], [None, None, "x", 3, 2.5]]
    for inline in (False, True):
        got = decode_workbook(xlsx_bytes(grid, inline=inline))
        assert got == [[None, "T", None, None, None], [None] * 5, [None, None, "x", "3", "2.5"]]


def listing(spark, files):
    from datetime import datetime

    return spark.createDataFrame(
        [(p, datetime(2025, 11, 2), len(b), b) for p, b in files], "path string, modification_time timestamp, length long, content binary"
    )


def test_convert_and_inventory(spark):
    book = xlsx_bytes(ordinary_sheet(3))
    files = [
        ("staging/R-D_leaderboard_20251102_100000.xlsx", book),
        ("staging/R-D_leaderboard_20251102_100000 (1).xlsx", book),
        ("staging/R-D_leaderboard_20251102_140000.xlsx", book[: len(book) // 2]),  # made-up truncated archive
        ("staging/R-D_leaderboard_20251102_180000.XLSX", book),
        ("staging/README.txt", b"made-up note"),
    ]
    df = listing(spark, files)
    rows, bad = decode_workbooks(df)
    assert {r["file_name"] for r in bad.collect()} == {"R-D_leaderboard_20251102_140000.xlsx"}
    assert rows.select("race").distinct().collect()[0][0] == "R"
    out = convert_workbooks(df).collect()
    assert sorted({r["file_name"] for r in out}) == ["R-D_leaderboard_20251102_100000 (1).csv", "R-D_leaderboard_20251102_100000.csv"]
    assert len(out) == 6
    inv = {r["path"]: r for r in staging_inventory(df).collect()}
    assert inv["staging/R-D_leaderboard_20251102_100000.xlsx"]["same_as"] == "staging/R-D_leaderboard_20251102_100000 (1).xlsx"
    assert inv["staging/R-D_leaderboard_20251102_100000 (1).xlsx"]["same_as"] == "staging/R-D_leaderboard_20251102_100000.xlsx"
    assert inv["staging/R-D_leaderboard_20251102_140000.xlsx"]["readable"] is False
    assert inv["staging/R-D_leaderboard_20251102_180000.XLSX"]["is_workbook"] is False
    assert inv["staging/README.txt"]["file_ts"] is None


def test_sheet_without_cells_opens_but_gives_no_rows(spark, monkeypatch):
    frames = []
    monkeypatch.setattr("windward.sources.xlsx.decode_workbook", lambda content: [])
    frames += xlsx._decode_batches([pd.DataFrame({"file_name": ["a.xlsx"], "content": [b""]})])
    assert [(f["row_idx"][0], f["error"][0]) for f in frames] == [(None, None)]
