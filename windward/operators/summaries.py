"""Aggregate summaries of silver: per boat, day, nation, series and race.

All are hash aggregations with map-side partial aggregation, so a hot
series or boat is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.operators.silver_view import BOAT, day_of, is_valid, silver_rows, valid_or_null


def boat_daily_summary(silver: DataFrame) -> DataFrame:
    """Per boat and day: snapshots, mean speed, best 24h speed, DTF, distance."""
    rows = silver_rows(
        silver,
        columns=BOAT + ["file_ts", "speed_last_report", "speed_24h", "dtf", "distance_last_report"],
    )
    return rows.groupBy(*BOAT, day_of("file_ts").alias("day")).agg(
        F.count_distinct("file_ts").alias("reports"),
        F.avg(valid_or_null("speed_last_report").cast("double")).alias("avg_speed"),
        F.max("speed_24h").alias("max_speed_24h"),
        F.min(valid_or_null("dtf")).alias("min_dtf"),
        F.sum(F.col("distance_last_report").cast("double")).alias("distance_sum"),
    )


def nation_summary(silver: DataFrame) -> DataFrame:
    """Boats, reports and mean speed by race and nation, with subtotals.

    One ROLLUP: level 'nation' per (race, nation), 'race' per race and
    'all' once.
    """
    rows = silver_rows(silver, columns=BOAT + ["race", "speed_last_report"])
    g = rows.rollup("race", "nation").agg(
        F.grouping_id().alias("_g"),
        F.count_distinct(F.struct(*BOAT)).alias("boats"),
        F.count(F.lit(1)).alias("reports"),
        F.avg(valid_or_null("speed_last_report").cast("double")).alias("avg_speed"),
    )
    level = F.when(F.col("_g") == 0, "nation").when(F.col("_g") == 1, "race").otherwise("all")
    return g.select(level.alias("level"), "race", "nation", "boats", "reports", "avg_speed")


def heading_rose(silver: DataFrame, sector_degrees: int = 30) -> DataFrame:
    """Share of reports per series in each heading sector (-1: out of range)."""
    rows = silver_rows(silver, columns=["series", "heading_last_report"]).where(
        F.col("heading_last_report").isNotNull()
    )
    h = F.col("heading_last_report")
    sector = F.when((h >= 0) & (h < 360), F.floor(h / sector_degrees) * sector_degrees).otherwise(-1).cast("int")
    counts = rows.groupBy("series", sector.alias("sector")).agg(F.count(F.lit(1)).alias("reports"))
    # At most 13 rows per series remain, so this window is tiny.
    total = F.sum("reports").over(Window.partitionBy("series"))
    return counts.withColumn("share", F.col("reports") / total)


def speed_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of speed per series, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per series, so
    the cost is one pass whatever the history size; ``accuracy`` 10000
    bounds the rank error at 0.01% of n.
    """
    rows = silver_rows(silver, columns=["series", "speed_last_report"]).where(is_valid("speed_last_report"))
    p = F.percentile_approx("speed_last_report", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("series").agg(F.count(F.lit(1)).alias("n"), p.alias("_p")).select(
        "series",
        "n",
        F.col("_p")[0].cast("float").alias("p50"),
        F.col("_p")[1].cast("float").alias("p90"),
        F.col("_p")[2].cast("float").alias("p99"),
    )


def approx_distinct_boats(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact report counts and a HyperLogLog estimate of boats per race."""
    rows = silver_rows(silver, columns=BOAT + ["race"])
    return rows.groupBy("race").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct(F.struct(*BOAT), rsd).alias("boats_estimate"),
    )


def boat_registry(silver: DataFrame) -> DataFrame:
    """Boat dimension: race, first and last sighting and the current team."""
    rows = silver_rows(silver, dedupe=False, columns=BOAT + ["race", "file_ts", "team"])
    per_snapshot = rows.groupBy(*BOAT, "file_ts").agg(F.min("race").alias("race"), F.min("team").alias("team"))
    return per_snapshot.groupBy(*BOAT).agg(
        F.min("race").alias("race"),
        F.min("file_ts").alias("first_ts"),
        F.max("file_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("reports"),
        F.max_by("team", "file_ts").alias("team"),
    )
