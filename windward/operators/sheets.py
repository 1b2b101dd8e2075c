"""Framing of decoded leaderboard sheets and their conversion to bronze.

A decoded sheet is a set of positioned rows ``(file_name, race, row_idx,
cells)``.  The standings table sits between a header row and four footer
rows; an arrivals table may come first.  All framing decisions are
per-file aggregates, computed as window aggregates over the file so that
framing, trimming and renumbering share one exchange by ``file_name``.

Identical repeated rows (a sheet decoded twice) are collapsed first, with
map-side partial aggregation, so copies of a hot file are merged before
anything is shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.cells import clean_cell, clean_cells, clean_label, row_text
from windward.functions.keys import bronze_name, key_in_name
from windward.schemas import BRONZE_COLUMNS
from windward.sources.tables import stored

# Header-row markers of the racing table (French and English sheets).
RACING_MARKERS = ["Depuis 30 minutes", "Since 30 minutes"]
# Row-3 texts, lower-cased, that announce an arrivals table above it.
ARRIVAL_MARKERS = ["arrivée", "arrival date"]
# Ranks of boats no longer racing: retired, did not finish, arrived.
NON_RACING_CODES = ["RET", "DNF", "ARV"]

DEFAULT_HEADER_ROW = 3
FOOTER_ROWS = 4
MAX_WIDTH = len(BRONZE_COLUMNS)


def _any_contains(cells: Column, needles, lower: bool) -> Column:
    def test(x: Column) -> Column:
        text = F.lower(x) if lower else x
        cond = None
        for n in needles:
            c = text.contains(n)
            cond = c if cond is None else (cond | c)
        return F.coalesce(cond, F.lit(False))

    return F.exists(cells, test)


def framed_rows(sheet_rows: DataFrame) -> DataFrame:
    """Distinct sheet rows annotated with their file's frame.

    Adds ``arrival_layout``, ``marker_found``, ``header_row``, ``last_row``,
    ``body_first``, ``body_last``, ``width`` and ``status`` ('conflict',
    'too_wide', 'no_body' or 'ok') to every row.
    """
    rows = sheet_rows.select("file_name", "race", "row_idx", "cells").dropDuplicates()
    by_file = Window.partitionBy("file_name")
    by_slot = Window.partitionBy("file_name", "row_idx")
    marker_hit = _any_contains(F.array(row_text("cells")), RACING_MARKERS, lower=False)
    step1 = (
        rows.withColumn(
            "arrival_layout",
            F.bool_or((F.col("row_idx") == 3) & _any_contains(F.col("cells"), ARRIVAL_MARKERS, lower=True)).over(by_file),
        )
        .withColumn("_marker_row", F.min(F.when(marker_hit, F.col("row_idx"))).over(by_file))
        .withColumn("last_row", F.max("row_idx").over(by_file))
        .withColumn("_versions", F.count(F.lit(1)).over(by_slot))
    )
    step2 = (
        step1.withColumn("marker_found", F.col("arrival_layout") & F.col("_marker_row").isNotNull())
        .withColumn(
            "header_row",
            F.when(F.col("arrival_layout") & F.col("marker_found"), F.col("_marker_row")).otherwise(
                F.lit(DEFAULT_HEADER_ROW)
            ),
        )
        .withColumn("body_first", F.col("header_row") + 2)
        .withColumn("body_last", F.col("last_row") - FOOTER_ROWS)
        .withColumn(
            "width",
            F.max(F.when(F.col("row_idx") >= F.col("header_row"), F.size("cells") - 1)).over(by_file),
        )
        .withColumn("_conflict", F.max(F.col("_versions")).over(by_file) > 1)
    )
    return step2.withColumn(
        "status",
        F.when(F.col("_conflict"), "conflict")
        .when(F.col("width") > MAX_WIDTH, "too_wide")
        .when(F.col("body_last") < F.col("body_first"), "no_body")
        .otherwise("ok"),
    ).drop("_marker_row", "_versions", "_conflict")


def sheet_frames(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet: layout, header row, body range, width and status."""
    return (
        framed_rows(sheet_rows)
        .groupBy("file_name")
        .agg(
            F.min("race").alias("race"),
            F.first("arrival_layout").alias("arrival_layout"),
            F.first("header_row").cast("int").alias("header_row"),
            F.first("marker_found").alias("marker_found"),
            F.first("last_row").cast("int").alias("last_row"),
            F.first("body_first").cast("int").alias("body_first"),
            F.first("body_last").cast("int").alias("body_last"),
            F.first("width").cast("int").alias("width"),
            F.first("status").alias("status"),
        )
    )


def clean_sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    """Every cell normalised as the converter reads it (repeats kept)."""
    return sheet_rows.select("file_name", "row_idx", clean_cells("cells").alias("cells"))


def body_rows(framed: DataFrame) -> DataFrame:
    """Body rows of convertible sheets, column A dropped and cells cleaned."""
    body = framed.where(
        (F.col("status") == "ok") & F.col("row_idx").between(F.col("body_first"), F.col("body_last"))
    )
    values = F.transform(F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(1))), clean_cell)
    return body.select("file_name", "race", "row_idx", values.alias("values"))


def sheets_to_bronze(sheet_rows: DataFrame) -> DataFrame:
    """The racing table of every sheet as 20 cleaned bronze strings per boat.

    Rows ranked exactly RET, DNF or ARV are dropped (case-sensitively; a
    missing rank is kept).  ``line_no`` numbers the surviving rows of a
    file from 0 in sheet order; ``file_name`` becomes the CSV name.
    """
    return framed_to_bronze(framed_rows(sheet_rows))


def framed_to_bronze(framed: DataFrame) -> DataFrame:
    """:func:`sheets_to_bronze` for rows whose frame is known."""
    body = body_rows(framed)
    rank = F.get("values", 0)
    racing = body.where(rank.isNull() | ~rank.isin(NON_RACING_CODES))
    order = Window.partitionBy("file_name").orderBy("row_idx")
    return racing.select(
        bronze_name("file_name").alias("file_name"),
        "race",
        (F.row_number().over(order) - 1).cast("int").alias("line_no"),
        *[F.get("values", i).alias(name) for i, name in enumerate(BRONZE_COLUMNS)],
    )


def wide_sheets_to_bronze(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert sheets that are too wide only because the publisher added columns on the right.

    The racing table ends at the one column labelled ``DTL``; if that is the last column of
    an ordinary sheet, what lies to its right is ignored.  Returns the bronze rows, and the
    sheets that stay rejected as ``(file_name, labels)``.

    Only sheets with a row that is too long are framed, and only once.
    """
    long = sheet_rows.where(F.size("cells") - 1 > MAX_WIDTH).select("file_name").distinct()
    framed = framed_rows(sheet_rows.join(long, "file_name", "left_semi")).where(F.col("status") == "too_wide")
    framed = stored(framed, "wide-sheets")
    header = F.when(F.col("row_idx") == F.col("header_row"), F.transform(F.slice("cells", 2, F.size("cells")), clean_label))
    labels = framed.groupBy("file_name").agg(F.first(header, ignorenulls=True).alias("labels"))
    ends = F.filter(F.transform("labels", lambda label, i: F.when(label == "DTL", i)), lambda i: i.isNotNull())
    fits = F.coalesce(ends == F.array(F.lit(MAX_WIDTH - 1)), F.lit(False))
    cut = framed.join(labels.where(fits), "file_name", "left_semi").withColumns(
        {"cells": F.slice("cells", 1, MAX_WIDTH + 1), "status": F.lit("ok")}
    )
    return framed_to_bronze(cut), labels.where(~fits)


def rejected_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Sheets that cannot be converted, with the reason."""
    return sheet_frames(sheet_rows).where(F.col("status").isin("conflict", "too_wide")).select(
        "file_name", "race", F.col("status").alias("reason")
    )


def sheet_header_labels(sheet_rows: DataFrame) -> DataFrame:
    """Cleaned racing-header labels of every sheet without conflicting rows."""
    framed = framed_rows(sheet_rows).where(F.col("status") != "conflict")
    header = F.when(F.col("row_idx") == F.col("header_row"), F.col("cells"))
    return (
        framed.groupBy("file_name")
        .agg(
            F.min("race").alias("race"),
            F.first("header_row").cast("int").alias("header_row"),
            F.first(header, ignorenulls=True).alias("_cells"),
        )
        .select(
            "file_name",
            "race",
            "header_row",
            F.coalesce(
                F.transform(F.slice("_cells", 2, F.greatest(F.size("_cells") - 1, F.lit(1))), clean_label),
                F.array().cast("array<string>"),
            ).alias("labels"),
        )
    )


def _digits_int(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def arrival_table_rows(sheet_rows: DataFrame) -> DataFrame:
    """Finishers listed in the arrivals table above the racing header."""
    framed = framed_rows(sheet_rows).where(F.col("arrival_layout") & F.col("marker_found"))
    rows = framed.where((F.col("row_idx") >= 5) & (F.col("row_idx") < F.col("header_row"))).select(
        "file_name", "race", "row_idx", clean_cells("cells").alias("c")
    )
    return rows.where(F.get("c", 1).isNotNull()).select(
        "file_name",
        "race",
        "row_idx",
        _digits_int(F.get("c", 1)).alias("finish_order"),
        F.get("c", 2).alias("nationality_sail"),
        F.get("c", 3).alias("skipper_boat"),
        F.get("c", 4).alias("arrival_text"),
    )


def retirements(sheet_rows: DataFrame) -> DataFrame:
    """Boats listed as retired (RET) or not finishing (DNF) in sheet bodies."""
    body = body_rows(framed_rows(sheet_rows))
    code = F.upper(F.get("values", 0))
    listed = body.where(code.isin("RET", "DNF")).select(
        "race",
        F.get("values", 1).alias("nationality_sail"),
        F.get("values", 2).alias("skipper_boat"),
        code.alias("code"),
        "file_name",
        key_in_name("file_name", ".xlsx").alias("file_ts"),
    )
    return listed.groupBy("race", "nationality_sail", "skipper_boat", "code").agg(
        F.min("file_ts").alias("first_file_ts"),
        F.max("file_ts").alias("last_file_ts"),
        F.count_distinct("file_name").alias("files"),
    )
