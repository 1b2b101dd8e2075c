"""Builder of small silver histories for tests."""

from windward.schemas import SILVER_COLUMNS, SILVER_SCHEMA

FILE = "R-D_leaderboard_20251102_{}0000.csv"


def silver(spark, *rows):
    """Made-up silver rows: each gives the hour of its snapshot, its sailor and other values."""
    full = []
    for hour, sailor, values in rows:
        row = dict.fromkeys(SILVER_COLUMNS) | dict(latitude=1.0, longitude=2.0, team="", sail="7", race="R", sailor=sailor)
        row |= {"file_name": FILE.format(hour), "file_ts": f"20251102_{hour}0000"} | values
        full.append(tuple(row[c] for c in SILVER_COLUMNS))
    return spark.createDataFrame(full, SILVER_SCHEMA)
