"""Silver repair and validation: duplicates, merges, layout and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.config import INITIAL_WATERLINE
from windward.functions.keys import series_of, snapshot_time
from windward.operators.silver_view import day_of, is_valid
from windward.operators.bronze_typing import bronze_to_silver
from windward.schemas import HEADING_COLUMNS, MEASURE_COLUMNS, SILVER_COLUMNS


def dedupe_silver(silver: DataFrame) -> DataFrame:
    """Distinct silver rows (NaN equals NaN, NULL equals NULL)."""
    return silver.select(*SILVER_COLUMNS).dropDuplicates()


def duplicate_snapshots(silver: DataFrame) -> DataFrame:
    """Files holding at least one row that occurs more than once."""
    counted = silver.select(*SILVER_COLUMNS).groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_file = counted.groupBy("file_name").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.where(F.col("rows") > F.col("distinct_rows")).withColumn(
        "extra_rows", F.col("rows") - F.col("distinct_rows")
    )


def value_range_violations(silver: DataFrame) -> DataFrame:
    """Distinct rows with a latitude, longitude or heading out of range."""
    rows = dedupe_silver(silver)

    def outside(c, lo, hi):
        return F.when(is_valid(c) & ((F.col(c) < lo) | (F.col(c) > hi)), F.lit(True))

    heading_bad = None
    for h in HEADING_COLUMNS:
        bad = F.col(h).isNotNull() & ((F.col(h) < 0) | (F.col(h) > 359))
        heading_bad = bad if heading_bad is None else heading_bad | bad
    checks = F.filter(
        F.array(
            F.when(outside("latitude", -90, 90), F.lit("latitude")),
            F.when(outside("longitude", -180, 180), F.lit("longitude")),
            F.when(F.coalesce(heading_bad, F.lit(False)), F.lit("heading")),
        ),
        lambda x: x.isNotNull(),
    )
    return rows.select("file_name", "sailor", "sail", "file_ts", checks.alias("checks")).where(F.size("checks") > 0)


def report_time_anomalies(silver: DataFrame, max_hours: float = 3.0, zone: str = "Europe/Paris") -> DataFrame:
    """Rows whose report clock is far from the snapshot time on a French clock."""
    rows = dedupe_silver(silver).where(F.col("time_in_france").isNotNull())
    expected = F.convert_timezone(F.lit("UTC"), F.lit(zone), snapshot_time("file_ts"))
    out = rows.select(
        "file_name",
        "sailor",
        "sail",
        "time_in_france",
        expected.alias("expected"),
    ).withColumn(
        "hours_off",
        F.timestamp_diff("SECOND", F.col("expected"), F.col("time_in_france")).cast("double") / 3600.0,
    )
    return out.where(F.abs(F.col("hours_off")) > max_hours)


def upsert_silver(target: DataFrame, batch_silver: DataFrame) -> DataFrame:
    """Target rows of snapshots absent from the batch, plus every batch row.

    A batch snapshot replaces all target rows of its file, even when it has
    fewer rows; applying the same batch twice gives the same result.  The
    batch's file names are few, so the anti join is cheap (AQE broadcasts
    them when their measured size allows).
    """
    names = batch_silver.select("file_name").distinct()
    kept = target.select(*SILVER_COLUMNS).join(names, "file_name", "left_anti")
    return kept.unionByName(batch_silver.select(*SILVER_COLUMNS))


def upsert_from_bronze(target: DataFrame, bronze: DataFrame) -> DataFrame:
    """:func:`upsert_silver` with a bronze batch typed from the first key on."""
    return upsert_silver(target, bronze_to_silver(bronze, INITIAL_WATERLINE))


def quality_trend(silver: DataFrame) -> DataFrame:
    """Per series and day, the shares of NaN coordinates and of null measures."""
    nans = sum(F.isnan(c).cast("int") for c in ("latitude", "longitude"))
    nulls = sum(F.col(c).isNull().cast("int") for c in MEASURE_COLUMNS)
    return dedupe_silver(silver).groupBy(series_of("file_name").alias("series"), day_of("file_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        (F.sum(nans) / (2 * F.count(F.lit(1)))).alias("nan_coordinates"),
        (F.sum(nulls) / (len(MEASURE_COLUMNS) * F.count(F.lit(1)))).alias("null_measures"),
    )


def newest_layers(layers: list[tuple[str, DataFrame]]) -> DataFrame:
    """The distinct silver rows of every snapshot from the newest layer that has it.

    ``layers`` lists ``(name, typed rows)`` from newest to oldest.  A snapshot is taken
    whole from one layer, named in ``layer``, even if an older one lists more boats.
    """
    ranked = [
        rows.select(*SILVER_COLUMNS, F.lit(age).alias("_age"), F.lit(name).alias("layer"))
        for age, (name, rows) in enumerate(layers)
    ]
    every = ranked[0]
    for rows in ranked[1:]:
        every = every.unionByName(rows)
    newest = every.groupBy("file_name").agg(F.min("_age").alias("_age"))
    return every.join(newest, ["file_name", "_age"], "left_semi").select(*SILVER_COLUMNS, "layer").dropDuplicates()


def snapshot_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Boats whose values differ between two versions of the same snapshots.

    A boat's values are compared column by column as sets over its rows in ``old`` and
    in ``new``, so repeated rows change nothing.  Coordinates count to 4 decimals and
    ranks without a final ``.0``.
    """
    boat = ["file_name", "nation", "sail", "sailor"]
    fields = [c for c in SILVER_COLUMNS if c not in boat + ["race", "file_ts"]]
    values = {c: F.col(c) for c in fields} | {
        "rank": F.regexp_replace("rank", r"\.0$", ""),
        "latitude": F.round(F.col("latitude").cast("double"), 4),
        "longitude": F.round(F.col("longitude").cast("double"), 4),
    }

    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(*boat, *[values[c].alias(c) for c in fields], F.lit(is_new).alias("_new")).dropDuplicates()

    # Structs keep a null value as a member of its set.
    sets = [
        F.array_sort(F.collect_set(F.when(F.col("_new") == is_new, F.struct(c)))).alias(f"{c}_{is_new}")
        for c in fields
        for is_new in (False, True)
    ]
    rows = side(old, False).unionByName(side(new, True))
    both = rows.groupBy("file_name").agg(F.count_distinct("_new").alias("_n")).where(F.col("_n") == 2)
    boats = rows.join(both, "file_name", "left_semi").groupBy(*boat).agg(
        F.bool_or("_new").alias("_in_new"), F.bool_or(~F.col("_new")).alias("_in_old"), *sets
    )
    change = F.when(~F.col("_in_old"), "added").when(~F.col("_in_new"), "removed").otherwise("changed")
    differing = F.filter(
        F.array(*[F.when(F.col(f"{c}_False") != F.col(f"{c}_True"), F.lit(c)) for c in fields]), lambda x: x.isNotNull()
    )
    named = boats.select(*boat, change.alias("change"), differing.alias("_d"))
    nothing = F.array().cast("array<string>")
    return named.where((F.col("change") != "changed") | (F.size("_d") > 0)).select(
        *boat, "change", F.when(F.col("change") == "changed", F.col("_d")).otherwise(nothing).alias("fields")
    )
