"""The common reading of silver used by the analytics.

Silver is append-only and repeated appends leave exact duplicate rows, so
analytics that count rows work on distinct rows.  Analytics that only take
minima, maxima or distinct counts skip that shuffle (``dedupe=False``):
duplicates cannot change their result.

A boat is ``(series, nation, sail, sailor)``; a NULL part is a value of its
own (grouping and windows treat NULLs as equal; joins use null-safe
equality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.functions.keys import series_of
from windward.schemas import BOAT_KEY, SILVER_COLUMNS


def silver_rows(silver: DataFrame, dedupe: bool = True, columns=None) -> DataFrame:
    """Silver rows with ``series`` added; distinct unless ``dedupe=False``.

    ``columns`` projects before anything else so the scan reads only what
    the caller needs (distinctness is still over all columns).
    """
    rows = silver.select(*SILVER_COLUMNS)
    if dedupe:
        rows = rows.dropDuplicates()
    rows = rows.withColumn("series", series_of("file_name"))
    if columns is not None:
        rows = rows.select(*columns)
    return rows


def is_valid(c) -> Column:
    """Neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def valid_or_null(c) -> Column:
    """The value when valid, else NULL (so aggregates skip NaN)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_valid(c), c)


def day_of(file_ts) -> Column:
    """Calendar date in the first eight digits of a key."""
    c = F.col(file_ts) if isinstance(file_ts, str) else file_ts
    return F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")


def boat_order_key() -> Column:
    """Sort key giving boats in (nation, sail, sailor) order, NULLs first."""
    parts = []
    for c in ["nation", "sail", "sailor"]:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


BOAT = BOAT_KEY
