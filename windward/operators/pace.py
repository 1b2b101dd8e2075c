"""Boat pace with the conditions of each snapshot taken out.

A report's speed is modelled as its boat's pace plus its snapshot's condition, by
least squares.  Given the paces, the best condition of a snapshot is the mean of what
they leave, so only the paces have to be solved for.  Conjugate gradients do that with
grouped sums over the reports: no matrix is built and no pairs of boats are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.operators.silver_view import BOAT, is_valid, silver_rows
from windward.sources.tables import stored

# Share of the speeds' own size that the remaining error of the equations may have.
TOLERANCE = 1e-10


def boat_reports(silver: DataFrame) -> DataFrame:
    """One finite speed per boat and snapshot: the mean of its distinct rows there."""
    speed = F.col("speed_last_report").cast("double")
    rows = silver_rows(silver).where(is_valid("speed_last_report") & (F.abs(speed) < float("inf")))
    return rows.groupBy(*BOAT, "file_name").agg(F.avg(speed).alias("speed"))


def _applied(reports: DataFrame, boats: DataFrame, value: str) -> DataFrame:
    """Per boat ``id``, ``value`` summed over its reports after taking each snapshot's mean away (``out``)."""
    own = reports.join(boats.select("id", F.col(value).alias("v")), "id")
    usual = own.groupBy("file_name").agg(F.avg("v").alias("usual"))
    return own.join(usual, "file_name").groupBy("id").agg(F.sum(F.col("v") - F.col("usual")).alias("out"))


def boat_pace_ratings(silver: DataFrame) -> DataFrame:
    """``reports``, ``mean_speed`` and ``pace`` of every boat with a finite speed.

    In each group of boats linked by common snapshots the conditions sum to zero over
    the reports.  Starting from the boats' mean speeds gives exactly that: every step
    below leaves the sum of the paces over a group's reports as it is.
    """
    speeds = stored(boat_reports(silver), "boat-speeds")
    means = speeds.groupBy(*BOAT).agg(F.count(F.lit(1)).alias("reports"), F.avg("speed").alias("mean_speed"))
    boats = stored(means.withColumn("id", F.monotonically_increasing_id()), "boats")
    same = [speeds[c].eqNullSafe(boats[c]) for c in BOAT]
    reports = stored(speeds.join(boats, same).select("id", "file_name", "speed", "mean_speed"), "boat-reports")

    # What the mean speeds leave unexplained: per boat, the sum of its reports' deviations
    # from their snapshot's mean, both after taking the boats' means away.
    left = reports.withColumn("gap", F.col("speed") - F.col("mean_speed"))
    usual = left.groupBy("file_name").agg(F.avg("gap").alias("usual"))
    rest = left.join(usual, "file_name").groupBy("id").agg(F.sum(F.col("gap") - F.col("usual")).alias("rest"))
    state = boats.join(rest, "id").select(
        "id", "reports", F.col("mean_speed").alias("pace"), "rest", (F.col("rest") / F.col("reports")).alias("step")
    )
    state = stored(state, "pace-state")
    size = F.sum(F.col("rest") * F.col("rest") / F.col("reports"))
    enough = TOLERANCE**2 * (reports.agg(F.sum(F.col("speed") * F.col("speed"))).first()[0] or 0.0)
    error = state.agg(size).first()[0] or 0.0
    while error > enough:
        moved = stored(state.join(_applied(reports, state, "step"), "id"), "pace-step")
        length = error / moved.agg(F.sum(F.col("step") * F.col("out"))).first()[0]
        moved = moved.withColumn("pace", F.col("pace") + length * F.col("step")).withColumn(
            "rest", F.col("rest") - length * F.col("out")
        )
        before, error = error, moved.agg(size).first()[0]
        step = F.col("rest") / F.col("reports") + F.lit(error / before) * F.col("step")
        state = stored(moved.select("id", "reports", "pace", "rest", step.alias("step")), "pace-state")
    return boats.join(state.select("id", "pace"), "id").select(*BOAT, "reports", "mean_speed", "pace")
