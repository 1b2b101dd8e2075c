"""Boat tracks: legs between successive reports and what derives from them.

Silver is first reduced to one position per boat and snapshot with a
partial aggregation; the per-boat ordering that follows runs over at most
one row per calendar slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.geo import great_circle_nm
from windward.functions.keys import epoch_to_ntz, key_epoch_seconds
from windward.operators.silver_view import BOAT, is_valid, silver_rows

SECONDS_PER_HOUR = 3600
SNAPSHOT_HOURS = 4


def track_points(silver: DataFrame) -> DataFrame:
    """One position per boat and snapshot, with its time as epoch seconds.

    Rows with NaN coordinates are skipped; of several rows the one with
    the smallest valid DTF, then the smallest latitude, is kept.
    """
    rows = silver_rows(
        silver,
        dedupe=False,
        columns=BOAT + ["file_ts", "latitude", "longitude", "dtf", "distance_last_report"],
    ).where(~F.isnan("latitude") & ~F.isnan("longitude") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    valid = is_valid("dtf")
    key = F.struct((~valid).alias("i"), F.when(valid, F.col("dtf")).alias("d"), F.col("latitude").alias("l"))
    payload = F.struct("latitude", "longitude", "dtf", "distance_last_report")
    return (
        rows.groupBy(*BOAT, "file_ts")
        .agg(F.min_by(payload, key).alias("p"))
        .select(*BOAT, "file_ts", "p.latitude", "p.longitude", "p.dtf", "p.distance_last_report")
        .withColumn("t", key_epoch_seconds("file_ts"))
    )


def legs(points: DataFrame) -> DataFrame:
    """Consecutive pairs of a boat's points, in key order."""
    w = Window.partitionBy(*BOAT).orderBy("file_ts")
    prev = points.select(
        "*",
        F.lag("file_ts").over(w).alias("from_ts"),
        F.lag("t").over(w).alias("from_t"),
        F.lag("latitude").over(w).alias("from_lat"),
        F.lag("longitude").over(w).alias("from_lon"),
        F.lag("dtf").over(w).alias("from_dtf"),
    ).where(F.col("from_ts").isNotNull())
    hours = (F.col("t") - F.col("from_t")).cast("double") / SECONDS_PER_HOUR
    distance = great_circle_nm(F.col("from_lat"), F.col("from_lon"), F.col("latitude"), F.col("longitude"))
    both_valid = is_valid("from_dtf") & is_valid("dtf")
    return prev.select(
        *BOAT,
        "from_ts",
        F.col("file_ts").alias("to_ts"),
        hours.alias("hours"),
        distance.alias("distance_nm"),
        (distance / hours).alias("speed"),
        F.when(both_valid, (F.col("from_dtf").cast("double") - F.col("dtf").cast("double")) / hours).alias("dtf_rate"),
        F.col("distance_last_report").alias("_reported"),
        "from_t",
        "t",
        "from_lat",
        "from_lon",
        "latitude",
        "longitude",
    )


def track_legs(silver: DataFrame) -> DataFrame:
    """Legs with great-circle distance, elapsed hours, speed and DTF rate."""
    return legs(track_points(silver)).select(
        *BOAT, "from_ts", "to_ts", "hours", "distance_nm", "speed", "dtf_rate"
    )


def position_jumps(silver: DataFrame, max_knots: float = 40.0) -> DataFrame:
    """Legs implying an impossible speed (over ``max_knots``)."""
    return track_legs(silver).where(F.col("speed") > max_knots).select(
        *BOAT, "from_ts", "to_ts", "hours", "distance_nm", "speed"
    )


def distance_consistency(silver: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Snapshot legs whose published distance disagrees with the positions."""
    leg = legs(track_points(silver)).where(
        (F.col("hours") == SNAPSHOT_HOURS) & (F.col("distance_nm") > 0) & is_valid("_reported") & (F.col("_reported") > 0)
    )
    ratio = F.col("_reported").cast("double") / F.col("distance_nm")
    return (
        leg.select(*BOAT, "to_ts", "distance_nm", F.col("_reported").alias("reported"), ratio.alias("ratio"))
        .where(F.abs(F.col("ratio") - 1) > tolerance)
    )


def interpolate_positions(silver: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Every boat's track resampled to whole UTC hours.

    Between consecutive reports at most ``max_gap_hours`` apart, each whole
    hour gets a position linear in time; longitude takes the shorter way
    round and is wrapped to [-180, 180).  The last report is kept as is.
    """
    points = track_points(silver)
    leg = legs(points).where((F.col("t") - F.col("from_t")) <= max_gap_hours * SECONDS_PER_HOUR)
    first_hour = F.ceil(F.col("from_t") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    last_hour = F.floor((F.col("t") - 1) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    hours = leg.where(first_hour <= last_hour).select(
        "*", F.explode(F.sequence(first_hour.cast("long"), last_hour.cast("long"), F.lit(SECONDS_PER_HOUR).cast("long"))).alias("h")
    )
    frac = (F.col("h") - F.col("from_t")).cast("double") / (F.col("t") - F.col("from_t")).cast("double")
    raw = F.col("longitude").cast("double") - F.col("from_lon").cast("double")
    dlon = F.when(raw > 180, raw - 360).when(raw < -180, raw + 360).otherwise(raw)
    lat = F.col("from_lat").cast("double") + (F.col("latitude").cast("double") - F.col("from_lat").cast("double")) * frac
    moved = F.col("from_lon").cast("double") + dlon * frac
    lon = F.when(moved >= 180, moved - 360).when(moved < -180, moved + 360).otherwise(moved)
    inner = hours.select(
        *BOAT, epoch_to_ntz("h").alias("ts"), lat.alias("latitude"), lon.alias("longitude"), (F.col("h") == F.col("from_t")).alias("observed")
    )
    last_w = Window.partitionBy(*BOAT)
    last = (
        points.withColumn("_last", F.max("file_ts").over(last_w))
        .where(F.col("file_ts") == F.col("_last"))
        .select(
            *BOAT,
            epoch_to_ntz("t").alias("ts"),
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
            F.lit(True).alias("observed"),
        )
    )
    return inner.unionByName(last)


def reporting_islands(silver: DataFrame) -> DataFrame:
    """Maximal runs of a boat's snapshots each exactly one slot apart."""
    snaps = (
        silver_rows(silver, dedupe=False, columns=BOAT + ["file_ts"])
        .groupBy(*BOAT, "file_ts")
        .agg(F.lit(1).alias("_one"))
        .withColumn("t", key_epoch_seconds("file_ts"))
    )
    w = Window.partitionBy(*BOAT).orderBy("file_ts")
    step = SNAPSHOT_HOURS * SECONDS_PER_HOUR
    starts = snaps.withColumn(
        "_new", F.coalesce((F.col("t") - F.lag("t").over(w)) != step, F.lit(True)).cast("long")
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy(*BOAT, "_island").agg(
        F.min("file_ts").alias("first_ts"),
        F.max("file_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("snapshots"),
    ).drop("_island")
