"""Snapshot keys, object names and URLs.

A snapshot key is the ``yyyyMMdd_HHmmss`` text of a slot on the
publisher's calendar.  It appears in every object name as
``<race>-<division>_leaderboard_<key>.<ext>`` and orders correctly as a
string, which is how waterlines compare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"\A\d{8}_\d{6}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_key(ts) -> Column:
    """Zone-less timestamp to its ``yyyyMMdd_HHmmss`` key."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")


def snapshot_time(key) -> Column:
    """Key to a zone-less timestamp; NULL when the text is not a valid key."""
    k = _col(key)

    def part(start: int, length: int) -> Column:
        return F.substring(k, start, length).try_cast("int")

    return F.when(
        k.rlike(KEY_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)),
    )


def key_epoch_seconds(key) -> Column:
    """Seconds since 1970-01-01 of a key read as a UTC time (BIGINT).

    Computed from the digits alone so the result does not depend on the
    session time zone.
    """
    k = _col(key)
    day = F.unix_date(F.try_to_date(F.substring(k, 1, 8), "yyyyMMdd")).cast("long")
    clock = (
        F.substring(k, 10, 2).try_cast("long") * 3600
        + F.substring(k, 12, 2).try_cast("long") * 60
        + F.substring(k, 14, 2).try_cast("long")
    )
    return F.when(k.rlike(KEY_PATTERN), day * 86400 + clock)


def epoch_to_ntz(seconds) -> Column:
    """Seconds since 1970-01-01 UTC to a zone-less timestamp, zone-independently."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def key_in_name(file_name, extension: str = ".csv") -> Column:
    """Snapshot key carried by an object name, or NULL.

    The key is ``d_t`` from the first ``leaderboard_`` + 8 digits ``d`` +
    ``_`` + 6 digits ``t`` + ``extension`` in the name, case-sensitively.
    A name without one (a copy such as ``x (1).csv``, ``.CSV``, a stray
    ``notes.csv``) gives NULL, so it can never pass a waterline filter.
    """
    ext = extension.replace(".", r"\.")
    found = F.regexp_extract(_col(file_name), rf"leaderboard_(\d{{8}}_\d{{6}}){ext}", 1)
    return F.when(found != "", found)


def series_of(file_name) -> Column:
    """The series (``<race>-<division>``): the name before ``_leaderboard_``."""
    return F.substring_index(_col(file_name), "_leaderboard_", 1)


def race_of(file_name) -> Column:
    """The race: the name before its first ``-``."""
    return F.substring_index(_col(file_name), "-", 1)


def object_name(path_or_url) -> Column:
    """Last ``/`` segment of a path or URL."""
    return F.substring_index(_col(path_or_url), "/", -1)


def bronze_name(name) -> Column:
    """Workbook name to its bronze CSV name (every ``.xlsx`` becomes ``.csv``)."""
    return F.replace(_col(name), F.lit(".xlsx"), F.lit(".csv"))


def snapshot_url(template, key) -> Column:
    """Substitute the key for the ``{}`` placeholder of a URL template."""
    return F.replace(_col(template), F.lit("{}"), _col(key))
