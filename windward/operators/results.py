"""Final results of a race and how well arrival times were estimated on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.keys import epoch_to_ntz, key_epoch_seconds, key_in_name, series_of
from windward.functions.parsers import nation_code, sail_number, sailor_name
from windward.operators.sheets import arrival_table_rows, body_rows, framed_rows
from windward.operators.silver_view import BOAT, is_valid, silver_rows

# States of a boat; where one snapshot lists several, the first of them counts.
STATES = ["finished", "retired", "not_finished", "racing"]
ARRIVAL_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
# Arrival tables show French winter time.
ARRIVAL_OFFSET_SECONDS = 3600
BAND_NM = 500


def arrival_seconds(text) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` as seconds since 1970-01-01 on the same clock; NULL if invalid."""
    c = F.col(text) if isinstance(text, str) else text
    part = lambda start, length: F.substring(c, start, length)
    hour, minute, second = (part(at, 2).try_cast("int") for at in (12, 15, 18))
    key = F.concat(part(7, 4), part(4, 2), part(1, 2), F.lit("_"), part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(ARRIVAL_PATTERN) & (hour < 24) & (minute < 60) & (second < 60), key_epoch_seconds(key))


def _boat(nationality_sail: Column, skipper_boat: Column) -> list[Column]:
    return [
        nation_code(nationality_sail).alias("nation"),
        sail_number(nationality_sail).alias("sail"),
        sailor_name(skipper_boat).alias("sailor"),
    ]


def finishers(arrivals: DataFrame) -> DataFrame:
    """Boats of the arrivals tables with ``arrived``, their earliest arrival in UTC epoch seconds."""
    boat = _boat(F.col("nationality_sail"), F.col("skipper_boat"))
    rows = arrivals.select(series_of("file_name").alias("series"), *boat, arrival_seconds("arrival_text").alias("t"))
    return rows.where("t IS NOT NULL").groupBy(*BOAT).agg((F.min("t") - ARRIVAL_OFFSET_SECONDS).alias("arrived"))


def race_results(sheet_rows: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per boat: its state when last listed, when it last raced, and its arrival.

    Listings come from the arrivals tables, the sheet bodies (boats out of the race
    included), bronze and silver.  Everything is a maximum, so listings are combined
    before the one shuffle and repeated rows change nothing.
    """
    rank = F.upper(F.regexp_replace("rank", r"^\s+|\s+$", ""))
    state = F.when(rank == "ARV", 0).when(rank == "RET", 1).when(rank == "DNF", 2).otherwise(3)
    series, none = series_of("file_name").alias("series"), F.lit(None)
    listed = lambda rows, key, boat: rows.select(
        series, *boat, key.alias("key"), state.alias("state"), none.cast("int").alias("place"), none.cast("long").alias("t")
    )
    body = body_rows(framed_rows(sheet_rows)).withColumn("rank", F.get("values", 0))
    named = _boat(F.col("nationality_sail"), F.col("skipper_boat"))
    arrived = arrival_table_rows(sheet_rows).select(
        series, *named, key_in_name("file_name", ".xlsx").alias("key"), F.lit(0).alias("state"),
        F.col("finish_order").alias("place"), arrival_seconds("arrival_text").alias("t"),
    ).withColumn("arrival_key", F.col("key"))
    others = (
        listed(body, key_in_name("file_name", ".xlsx"), _boat(F.get("values", 1), F.get("values", 2)))
        .unionByName(listed(bronze, key_in_name("file_name"), named))
        .unionByName(listed(silver, F.col("file_ts"), [F.col(c) for c in BOAT[1:]]))
    )
    rows = arrived.unionByName(others, allowMissingColumns=True).where("key IS NOT NULL AND NOT sailor <=> ''")
    # The largest (key, -value) holds the smallest value at the largest key; a NULL value comes last.
    at_last = lambda key, value: F.max(F.when(F.col(key).isNotNull(), F.struct(F.col(key), (-F.col(value)).alias("v"))))
    found = rows.groupBy(*BOAT).agg(
        at_last("key", "state").alias("last"),
        F.max(F.when(F.col("state") == 3, F.col("key"))).alias("last_racing_ts"),
        at_last("arrival_key", "place").alias("place"),
        at_last("arrival_key", "t").alias("arrival"),
    )
    return found.select(
        *BOAT,
        F.get(F.array(*map(F.lit, STATES)), -F.col("last.v")).alias("state"),
        F.col("last.key").alias("last_ts"),
        "last_racing_ts",
        (-F.col("place.v")).alias("finish_order"),
        epoch_to_ntz(-F.col("arrival.v")).alias("arrival"),
    )


def eta_backtest(silver: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Errors of "distance left / 24-hour speed" against real arrivals, by distance left.

    ``median_error`` and ``median_abs_error`` are exact (lower) medians in hours.  They
    come from sorted windows, which spill, rather than from sets held in memory.
    """
    speed = F.col("avg_speed_24h").cast("double")
    rows = silver_rows(silver).where(is_valid("dtf") & is_valid("avg_speed_24h") & (speed > 0) & (speed < float("inf")))
    fin = finishers(arrivals)
    hours = (key_epoch_seconds("file_ts") - F.col("arrived")) / F.lit(3600.0)
    scored = (
        rows.join(fin, [rows[c].eqNullSafe(fin[c]) for c in BOAT])
        .where(hours < 0)
        .select(
            *[rows[c] for c in BOAT],
            (F.floor(F.col("dtf").cast("double") / BAND_NM).cast("double") * BAND_NM).try_cast("int").alias("band"),
            (hours + F.col("dtf").cast("double") / speed).alias("error"),
        )
    )
    band = Window.partitionBy("series", "band")
    place = lambda value: F.row_number().over(band.orderBy(value))
    middle = F.ceil(F.count(F.lit(1)).over(band) / 2)
    ranked = scored.select(
        "*", middle.alias("m"), place(F.col("error")).alias("i"), place(F.abs("error")).alias("j")
    )
    return ranked.groupBy("series", "band").agg(
        F.count_distinct(F.struct("nation", "sail", "sailor")).alias("boats"),
        F.count(F.lit(1)).alias("estimates"),
        F.max(F.when(F.col("i") == F.col("m"), F.col("error"))).alias("median_error"),
        F.max(F.when(F.col("j") == F.col("m"), F.abs("error"))).alias("median_abs_error"),
    )
