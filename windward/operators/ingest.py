"""The snapshot calendar, the fetch manifest and the download log.

The publisher puts a workbook online every few hours.  The manifest is the
calendar of expected snapshots; the attempt log says which of them landed.
Everything here is a join or aggregation keyed by object name, so failed
downloads stay queued instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.keys import (
    KEY_PATTERN,
    bronze_name,
    key_epoch_seconds,
    key_in_name,
    object_name,
    series_of,
    snapshot_key,
    snapshot_time,
    snapshot_url,
)

OK_STATUS = 200


def snapshot_calendar(start: str, end: str, step_hours=4) -> F.Column:
    """Array of slot timestamps from key ``start`` to key ``end`` inclusive.

    An ``end`` off the grid is not a slot: the last slot is the last grid
    point not after it.  Arguments are column names or Columns.
    """
    lo, hi = snapshot_time(start), snapshot_time(end)
    step = F.make_dt_interval(F.lit(0), F.col(step_hours) if isinstance(step_hours, str) else F.lit(step_hours))
    return F.when(lo <= hi, F.sequence(lo, hi, step)).otherwise(F.array().cast("array<timestamp_ntz>"))


def fetch_manifest(race_series: DataFrame) -> DataFrame:
    """One row per series and calendar slot: key, time, URL and object name."""
    slots = race_series.select(
        "series_id", "url_template", F.explode(snapshot_calendar("start_key", "end_key", "step_hours")).alias("snapshot_ts")
    )
    keyed = slots.withColumn("file_ts", snapshot_key("snapshot_ts"))
    url = snapshot_url(F.col("url_template"), F.col("file_ts"))
    return keyed.select("series_id", "file_ts", "snapshot_ts", url.alias("url"), object_name(url).alias("file_name"))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """The attempt log with shipped-twice log lines collapsed (by attempt_id)."""
    return attempts.dropDuplicates(["attempt_id"])


def landed_names(attempts: DataFrame) -> DataFrame:
    """Object names with at least one HTTP 200 attempt."""
    return attempts.where(F.col("http_status") == OK_STATUS).select("file_name").distinct()


def pending_snapshots(manifest: DataFrame, attempts: DataFrame) -> DataFrame:
    """Calendar snapshots with no successful download yet, with their failures."""
    per_file = attempts.groupBy("file_name").agg(
        F.count_distinct("attempt_id").alias("failed_attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.bool_or(F.col("http_status") == OK_STATUS).alias("_landed"),
    )
    joined = manifest.join(per_file, "file_name", "left")
    return joined.where(~F.coalesce(F.col("_landed"), F.lit(False))).select(
        "series_id",
        "file_ts",
        "file_name",
        "url",
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("long").alias("failed_attempts"),
        "last_attempt_at",
    )


def next_snapshots(pending: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` oldest outstanding snapshots of each series."""
    w = Window.partitionBy("series_id").orderBy("file_ts")
    return (
        pending.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("series_id", "position", "file_ts", "url", "file_name")
    )


def landed_snapshots(attempts: DataFrame) -> DataFrame:
    """Landed snapshots: first success, its size, successes, failures before."""
    log = distinct_attempts(attempts)
    ok = F.col("http_status") == OK_STATUS
    first = F.min(F.when(ok, F.col("attempted_at"))).over(Window.partitionBy("file_name"))
    marked = log.withColumn("_first", first).where(F.col("_first").isNotNull())
    failed_before = (~F.coalesce(ok, F.lit(False))) & (F.col("attempted_at") < F.col("_first"))
    return marked.groupBy("file_name").agg(
        F.min(F.when(ok, F.col("series_id"))).alias("series_id"),
        F.min(F.when(ok, F.col("file_ts"))).alias("file_ts"),
        F.first("_first").alias("first_success_at"),
        F.min_by("n_bytes", F.when(ok, F.struct("attempted_at", "attempt_id"))).alias("n_bytes"),
        F.count_if(ok).alias("successes"),
        F.count_if(failed_before).alias("failures_before"),
    )


def fetch_failure_report(attempts: DataFrame) -> DataFrame:
    """Failed downloads per series and outcome (status text or 'no response')."""
    failed = attempts.where(F.col("http_status").isNull() | (F.col("http_status") != OK_STATUS))
    outcome = F.coalesce(F.col("http_status").cast("string"), F.lit("no response"))
    return failed.groupBy("series_id", outcome.alias("outcome")).agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.count_distinct("file_ts").alias("snapshots"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )


def snapshot_gaps(manifest: DataFrame, attempts: DataFrame) -> DataFrame:
    """Runs of consecutive calendar slots that never landed, per series."""
    landed = landed_names(attempts).withColumn("_landed", F.lit(True))
    slots = manifest.join(landed, "file_name", "left").withColumn("_landed", F.coalesce("_landed", F.lit(False)))
    w_all = Window.partitionBy("series_id").orderBy("file_ts")
    w_state = Window.partitionBy("series_id", "_landed").orderBy("file_ts")
    runs = slots.withColumn("_run", F.row_number().over(w_all) - F.row_number().over(w_state)).where(~F.col("_landed"))
    return runs.groupBy("series_id", "_run").agg(
        F.min("file_ts").alias("gap_start"), F.max("file_ts").alias("gap_end"), F.count(F.lit(1)).alias("slots")
    ).drop("_run")


def read_url_list(url_lines: DataFrame) -> DataFrame:
    """The stored URL queue: non-blank lines exactly as stored, in line order."""
    return url_lines.where(F.col("line").rlike(r"(?U)\S")).select("line_no", F.col("line").alias("url"))


def reconcile_url_list(url_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare the URL queue with the manifest: duplicates, gaps and strays."""
    listed = (
        read_url_list(url_lines)
        .select(F.regexp_replace("url", r"(?U)\s+\z", "").alias("url"))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("list_lines"))
    )
    wanted = manifest.select("url").distinct().withColumn("in_manifest", F.lit(True))
    both = listed.join(wanted, "url", "full")
    lines = F.coalesce(F.col("list_lines"), F.lit(0)).cast("long")
    in_manifest = F.coalesce(F.col("in_manifest"), F.lit(False))
    status = (
        F.when(lines == 0, "missing_from_list")
        .when(~in_manifest, "not_in_manifest")
        .when(lines > 1, "duplicate")
        .otherwise("ok")
    )
    return both.select("url", lines.alias("list_lines"), in_manifest.alias("in_manifest"), status.alias("status"))


def series_names(race_series: DataFrame) -> DataFrame:
    """``(series_id, series)`` with series = race + '-' + division."""
    return race_series.select("series_id", F.concat_ws("-", "race", "division").alias("series"))


def _names_per_series(names: DataFrame, column: str, extension: str, alias: str) -> DataFrame:
    name = F.col(column)
    keyed = names.select(name.alias("_n")).where(key_in_name("_n", extension).isNotNull())
    return keyed.groupBy(series_of("_n").alias("series")).agg(F.count_distinct("_n").alias(alias))


def snapshot_completeness(
    race_series: DataFrame,
    attempts: DataFrame,
    staged: DataFrame,
    sheet_rows: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
) -> DataFrame:
    """Per series, snapshots at each stage from calendar to silver."""
    manifest = fetch_manifest(race_series)
    per_series = manifest.groupBy("series_id").agg(F.count(F.lit(1)).alias("expected"))
    landed = (
        manifest.join(landed_names(attempts), "file_name", "left_semi")
        .groupBy("series_id")
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    out = series_names(race_series).join(per_series, "series_id", "left").join(landed, "series_id", "left")
    stages = [
        _names_per_series(staged.select(object_name("path").alias("n")), "n", ".xlsx", "staged"),
        _names_per_series(sheet_rows, "file_name", ".xlsx", "decoded"),
        _names_per_series(bronze, "file_name", ".csv", "bronze"),
        _names_per_series(silver, "file_name", ".csv", "silver"),
    ]
    for stage in stages:
        out = out.join(stage, "series", "left")
    counts = ["expected", "landed", "staged", "decoded", "bronze", "silver"]
    return out.select("series_id", "series", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def snapshot_latency(race_series: DataFrame, attempts: DataFrame, load_marks: DataFrame, silver: DataFrame) -> DataFrame:
    """Per calendar slot, when it landed and when it was loaded, with the hours each step took.

    A slot counts as loaded at the first recorded waterline of its series at or above
    its key, provided that silver holds its file.  Each mark covers the keys above the
    next lower one, so every slot meets one mark.
    """
    manifest = fetch_manifest(race_series)
    landed = landed_snapshots(attempts).select("file_name", F.col("first_success_at").alias("landed_at"))
    valid = load_marks.where(F.col("waterline").rlike(KEY_PATTERN))
    per_key = valid.groupBy("series_id", "waterline").agg(F.min("written_at").alias("written_at"))
    # The earliest write at or above each key: a running minimum from the highest key down.
    downward = Window.partitionBy("series_id").orderBy(F.desc("waterline"))
    marks = per_key.select(
        F.col("series_id").alias("_series_id"),
        F.col("waterline").alias("_to"),
        F.coalesce(F.lead("waterline").over(downward), F.lit("")).alias("_from"),
        F.min("written_at").over(downward).alias("_loaded_at"),
    )
    in_silver = silver.select(F.col("file_name").alias("_csv")).distinct()
    covers = (
        (F.col("series_id") == F.col("_series_id")) & (F.col("file_ts") > F.col("_from")) & (F.col("file_ts") <= F.col("_to"))
    )
    slots = (
        manifest.join(landed, "file_name", "left")
        .join(in_silver, bronze_name("file_name") == F.col("_csv"), "left")
        .join(marks, covers, "left")
        .withColumn("loaded_at", F.when(F.col("_csv").isNotNull(), F.col("_loaded_at")))
    )
    landed_s, loaded_s = (F.unix_micros(c) / 1e6 for c in ("landed_at", "loaded_at"))
    return slots.select(
        "series_id",
        "file_ts",
        "landed_at",
        "loaded_at",
        ((landed_s - key_epoch_seconds("file_ts")) / 3600).alias("fetch_hours"),
        ((loaded_s - landed_s) / 3600).alias("load_hours"),
    )
