"""Gold standings stay in step with silver, and sheets that got more columns are loaded."""

import datetime as dt

from tests.sheet_builders import ordinary_sheet, to_rows
from tests.silver_builders import silver
from windward.operators.sheets import sheets_to_bronze, wide_sheets_to_bronze


def same(got, want):
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_columns_right_of_the_table_are_ignored(spark):
    grid = ordinary_sheet(3)
    grid[3] = [None, "Rank"] + [f"c{i}" for i in range(18)] + ["DTL"]
    marked = [row + ["Since 30 minutes" if at == 6 else "x"] for at, row in enumerate(grid)]
    twice = [row + ["DTL"] for row in grid]
    rows = [("a_leaderboard_20251102_100000.xlsx", marked), ("b.xlsx", twice), ("c.xlsx", grid)]
    schema = "file_name string, race string, row_idx int, cells array<string>"
    frame = lambda rows: spark.createDataFrame([r for name, g in rows for r in to_rows(name, g)], schema)
    bronze, rejected = wide_sheets_to_bronze(frame(rows))
    same(bronze, sheets_to_bronze(frame([(rows[0][0], grid)])))
    assert [(r.file_name, r.labels.count("DTL")) for r in rejected.collect()] == [("b.xlsx", 2)]
