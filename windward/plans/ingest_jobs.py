"""Jobs over the calendar, URL queue and download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.config import run_dir
from windward.operators import ingest
from windward.plans import downloads
from windward.sources import http
from windward.sources.tables import kept_once, read_table


def fetch_manifest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The manifest kept at ``path`` (default: a fresh shared folder), written there if none is."""
    return kept_once(ingest.fetch_manifest(read_table(spark, root, "race_series")), path or run_dir(spark, "manifest"))


def read_url_list(spark: SparkSession, root: str) -> DataFrame:
    return ingest.read_url_list(read_table(spark, root, "url_lines"))


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    manifest = ingest.fetch_manifest(read_table(spark, root, "race_series"))
    return ingest.pending_snapshots(manifest, read_table(spark, root, "fetch_attempts"))


def next_snapshots(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return ingest.next_snapshots(pending_snapshots(spark, root), n)


def landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landed_snapshots(read_table(spark, root, "fetch_attempts"))


def fetch_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fetch_failure_report(read_table(spark, root, "fetch_attempts"))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    manifest = ingest.fetch_manifest(read_table(spark, root, "race_series"))
    return ingest.snapshot_gaps(manifest, read_table(spark, root, "fetch_attempts"))


def reconcile_url_list(spark: SparkSession, root: str) -> DataFrame:
    manifest = ingest.fetch_manifest(read_table(spark, root, "race_series"))
    return ingest.reconcile_url_list(read_table(spark, root, "url_lines"), manifest)


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    names = ["race_series", "fetch_attempts", "staged_workbooks", "sheet_rows", "bronze_reports", "silver_reports"]
    return ingest.snapshot_completeness(*[read_table(spark, root, n) for n in names])


def fetch_snapshots(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """Fetch every pending snapshot once; returns the attempt rows (no bodies)."""
    fetched = http.fetch_snapshots(pending_snapshots(spark, root), parallelism=parallelism)
    return fetched.drop("content")


def ingest_snapshots(spark: SparkSession, root: str, download_dir: str | None = None) -> DataFrame:
    """Manifest, pending snapshots, bulk fetch and landing, as one download run.

    ``download_dir`` keeps the attempts and workbooks of all runs (default: a fresh
    shared folder), so a snapshot that landed in an earlier run is not fetched again.
    Returns the attempts of this run.
    """
    manifest = ingest.fetch_manifest(read_table(spark, root, "race_series"))
    download_dir = download_dir or run_dir(spark, "downloads")
    run = downloads.download_pending(manifest, read_table(spark, root, "fetch_attempts"), download_dir)
    return downloads.read_attempts(spark, download_dir).where(F.col("run") == F.lit(run))


def snapshot_latency(spark: SparkSession, root: str) -> DataFrame:
    names = ["race_series", "fetch_attempts", "load_marks", "silver_reports"]
    return ingest.snapshot_latency(*[read_table(spark, root, n) for n in names])
