"""Jobs over typed silver history: standings, summaries, tracks, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from windward.config import run_dir
from windward.operators import identity, maintenance, pace, proximity, results, standings, summaries, tracks
from windward.operators.bronze_typing import bronze_to_silver
from windward.operators.sheets import arrival_table_rows, sheets_to_bronze
from windward.operators.staging import convert_workbooks
from windward.plans import gold, loads
from windward.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from windward.sources.files import write_silver
from windward.sources.tables import read_table, stored


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_reports")


def _published(found: DataFrame, name: str, partition: str) -> DataFrame:
    """Write a gold table to a fresh shared folder and read it back."""
    path = run_dir(found.sparkSession, name)
    loads.write_gold(found, path, partition)
    return found.sparkSession.read.schema(found.schema).parquet(path).select(*found.columns)


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    return standings.latest_positions(_silver(spark, root))


def standings_at(spark: SparkSession, root: str, at: str | None = None) -> DataFrame:
    return standings.standings_at(_silver(spark, root), at)


def daily_standings(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day standings, written as a gold table by day and read back."""
    return _published(standings.daily_standings(_silver(spark, root)), "daily-standings", "day")


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Publish the standings of silver, merge the bronze snapshots, and say which standings that changed."""
    silver_dir, gold_dir = run_dir(spark, "merged-silver"), run_dir(spark, "gold-standings")
    write_silver(_silver(spark, root), silver_dir)
    loads.write_gold(standings.daily_standings(_silver(spark, root)), gold_dir)
    return gold.refresh_gold(read_table(spark, root, "bronze_reports"), silver_dir, gold_dir)


def leader_changes(spark: SparkSession, root: str) -> DataFrame:
    return standings.leader_changes(_silver(spark, root))


def fleet_spread(spark: SparkSession, root: str) -> DataFrame:
    return standings.fleet_spread(_silver(spark, root))


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    return standings.rank_history(_silver(spark, root))


def top_fastest_24h(spark: SparkSession, root: str) -> DataFrame:
    return standings.top_fastest_24h(_silver(spark, root))


def rank_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return standings.rank_consistency(_silver(spark, root))


def eta_estimates(spark: SparkSession, root: str) -> DataFrame:
    return standings.eta_estimates(_silver(spark, root))


def boat_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.boat_daily_summary(_silver(spark, root))


def nation_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.nation_summary(_silver(spark, root))


def heading_rose(spark: SparkSession, root: str) -> DataFrame:
    return summaries.heading_rose(_silver(spark, root))


def speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return summaries.speed_percentiles(_silver(spark, root))


def approx_distinct_boats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_distinct_boats(_silver(spark, root))


def boat_registry(spark: SparkSession, root: str) -> DataFrame:
    return summaries.boat_registry(_silver(spark, root))


def track_legs(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_legs(_silver(spark, root))


def position_jumps(spark: SparkSession, root: str) -> DataFrame:
    return tracks.position_jumps(_silver(spark, root))


def distance_consistency(spark: SparkSession, root: str) -> DataFrame:
    return tracks.distance_consistency(_silver(spark, root))


def interpolate_positions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.interpolate_positions(_silver(spark, root))


def reporting_islands(spark: SparkSession, root: str) -> DataFrame:
    return tracks.reporting_islands(_silver(spark, root))


def dedupe_silver(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.dedupe_silver(_silver(spark, root))


def duplicate_silver_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.duplicate_snapshots(_silver(spark, root))


def value_range_violations(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.value_range_violations(_silver(spark, root))


def report_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.report_time_anomalies(_silver(spark, root))


def upsert_silver(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.upsert_from_bronze(_silver(spark, root), read_table(spark, root, "bronze_reports"))


def boat_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return identity.boat_identities(_silver(spark, root))


def proximity_groups(spark: SparkSession, root: str) -> DataFrame:
    return proximity.proximity_groups(_silver(spark, root))


def migrate_silver_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite silver by series and key into a fresh shared folder and read it back."""
    return loads.migrate_layout(spark, _silver(spark, root), run_dir(spark, "silver-by-series"))


def silver_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.quality_trend(_silver(spark, root))


def rebuild_silver(spark: SparkSession, root: str) -> DataFrame:
    """The complete silver history rebuilt from every layer, written to a new folder.

    The current silver is only read.  Raises if a snapshot of any layer is missing
    from the result, so the new history can replace the old one without a further check.
    """
    layers = [
        ("staging", bronze_to_silver(stored(convert_workbooks(read_table(spark, root, "staged_workbooks")), "converted"))),
        ("sheets", bronze_to_silver(stored(sheets_to_bronze(read_table(spark, root, "sheet_rows")), "converted"))),
        ("bronze", bronze_to_silver(read_table(spark, root, "bronze_reports"))),
        ("silver", _silver(spark, root)),
    ]
    path = run_dir(spark, "rebuilt-silver")
    maintenance.newest_layers(layers).repartition("file_ts").write.partitionBy("file_ts").parquet(path)
    schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField("layer", T.StringType())])
    rebuilt = spark.read.schema(schema).parquet(path).select(*SILVER_COLUMNS, "layer")
    present = rebuilt.select("file_name").distinct()
    for name, rows in layers:
        if not rows.select("file_name").distinct().join(present, "file_name", "left_anti").isEmpty():
            raise RuntimeError(f"snapshots of layer {name} are missing from the rebuilt silver")
    return rebuilt


def snapshot_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What converted snapshots would change in silver, boat by boat."""
    return maintenance.snapshot_corrections(_silver(spark, root), bronze_to_silver(read_table(spark, root, "bronze_reports")))


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Every boat's final result, written as a gold table by series and read back."""
    found = results.race_results(
        read_table(spark, root, "sheet_rows"), read_table(spark, root, "bronze_reports"), _silver(spark, root)
    )
    return _published(found, "race-results", "series")


def eta_backtest(spark: SparkSession, root: str) -> DataFrame:
    return results.eta_backtest(_silver(spark, root), arrival_table_rows(read_table(spark, root, "sheet_rows")))


def boat_pace_ratings(spark: SparkSession, root: str) -> DataFrame:
    return pace.boat_pace_ratings(_silver(spark, root))
