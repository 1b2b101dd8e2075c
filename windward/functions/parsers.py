"""Parsers that turn bronze display strings into typed silver values.

Every parser is a native Spark expression, so typing a bronze table is a
single projection inside whole-stage code generation.  They never throw,
whatever the ANSI setting: bad input gives NaN (coordinates) or NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from windward.functions.keys import key_in_name


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DECIMAL = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"


def coordinate_from_pieces(pieces, invalid: str = "nan") -> Column:
    """:func:`parse_coordinate` given the text already split on ``°``."""
    pieces = _col(pieces)
    rest = F.get(pieces, 1)
    degrees = F.regexp_extract(F.get(pieces, 0), _DECIMAL, 1).try_cast("float")
    minutes = F.regexp_extract(rest, r"^[0-9.]+", 0).try_cast("float")
    # The quotient is rounded back to FLOAT before the FLOAT addition, so
    # the result is bit-identical to single-precision arithmetic.
    value = degrees + (minutes / F.lit(60.0)).cast("float")
    signed = F.when(F.substring(rest, -1, 1).isin("S", "W"), -value).otherwise(value)
    fallback = F.lit(float("nan") if invalid == "nan" else None).cast("float")
    return F.coalesce(signed, fallback)


def coordinate_pieces(c) -> Column:
    return F.split(_col(c), "°", -1)


def parse_coordinate(c, invalid: str = "nan") -> Column:
    """Degrees and decimal minutes (``46°30.00'N``) to signed degrees (FLOAT).

    The text before the first ``°`` is the degrees; the minutes are the
    leading run of ASCII digits and dots of the piece after it (up to any
    further ``°``); seconds are ignored.  The value is
    ``degrees + minutes / 60`` in 32-bit arithmetic, negated when that
    piece ends in a capital ``S`` or ``W``.  Ranges are not checked.
    Anything unparsable gives NaN, or NULL with ``invalid="null"``.
    """
    return coordinate_from_pieces(coordinate_pieces(c), invalid)


def parse_heading(c) -> Column:
    """Heading text (``245°``) to whole degrees (INT), truncating decimals.

    After removing every ``°`` the rest must be optional spaces, an
    optional sign, digits, optionally a dot and digits, and optional
    spaces; otherwise, or beyond 32 bits, the result is NULL.
    """
    c = F.regexp_replace(_col(c), "°", "")
    return F.regexp_extract(c, r"^\s*([+-]?\d+)(\.\d*)?\s*$", 1).try_cast("int")


def parse_measure(c) -> Column:
    """Speed or distance text to FLOAT, keeping only digits and dots.

    Signs, thousands separators and decimal commas are dropped with the
    unit, so ``-3.5 kts`` is 3.5 and ``12,5 kts`` is 125.  Nothing left, or
    something that is not a number (``1.2.3``, ``.``), gives NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("float")


@dataclass(frozen=True)
class NameOverride:
    """A skipper whose name does not have exactly two words.

    ``sailor_prefix`` selects the rows and fixes the sailor; ``team_prefix``
    selects the rows whose team starts at 1-based position ``team_start``.
    """

    sailor_prefix: str
    sailor: str
    team_prefix: str
    team_start: int


# The publisher's two known three-word skippers.
DEFAULT_OVERRIDES = (
    NameOverride("Jean Le", "Jean Le Cam", "Jean Le Cam", 13),
    NameOverride("Denis Van", "Denis Van Weynbergh", "Denis Van", 21),
)


def _tokens(c: Column) -> Column:
    return F.split(c, " ", -1)


def sailor_name(c, overrides=DEFAULT_OVERRIDES, tokens=None) -> Column:
    """Skipper: the first two space-separated tokens of ``skipper_boat``.

    One token gives itself; NULL gives ''.  The first override whose
    sailor prefix starts the text wins.  ``tokens`` may pass the text
    already split on single spaces.
    """
    c = _col(c)
    tokens = _tokens(c) if tokens is None else _col(tokens)
    default = F.concat_ws(" ", F.get(tokens, 0), F.get(tokens, 1))
    out = None
    for o in overrides:
        cond = c.startswith(o.sailor_prefix)
        out = F.when(cond, F.lit(o.sailor)) if out is None else out.when(cond, F.lit(o.sailor))
    return default if out is None else out.otherwise(default)


def team_name(c, overrides=DEFAULT_OVERRIDES, tokens=None) -> Column:
    """Boat or team: tokens from the third on joined by spaces, '' if none.

    The first override whose team prefix starts the text sets the team to
    the trimmed text from its start position.
    """
    c = _col(c)
    tokens = _tokens(c) if tokens is None else _col(tokens)
    default = F.concat_ws(" ", F.slice(tokens, 3, F.greatest(F.size(tokens), F.lit(1))))
    out = None
    for o in overrides:
        cond = c.startswith(o.team_prefix)
        value = F.trim(F.substr(c, F.lit(o.team_start)))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return default if out is None else out.otherwise(default)


def nation_code(c, tokens=None) -> Column:
    """Nation: the first token of ``nationality_sail`` (NULL stays NULL)."""
    tokens = _tokens(_col(c)) if tokens is None else _col(tokens)
    return F.get(tokens, 0)


def sail_number(c, tokens=None) -> Column:
    """Sail: the second and third tokens of ``nationality_sail``, '' if none."""
    tokens = _tokens(_col(c)) if tokens is None else _col(tokens)
    return F.concat_ws(" ", F.get(tokens, 1), F.get(tokens, 2))


def split_tokens(c) -> Column:
    """Split on every single space (two spaces give an empty token)."""
    return _tokens(_col(c))


def report_time(file_name, time, extension: str = ".csv") -> Column:
    """Report timestamp: the file's date plus the wall clock in the row.

    The date comes from the snapshot key in the file name; the clock is the
    first five characters of ``time`` read strictly as ``HH:mm``.  The
    result is zone-less and never rolls over midnight.
    """
    return report_time_from_key(key_in_name(file_name, extension), time)


def report_time_from_key(key, time) -> Column:
    """:func:`report_time` given the snapshot key already extracted."""
    key = _col(key)
    clock = F.substring(_col(time), 1, 5)
    ok = clock.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    return F.when(
        key.isNotNull() & ok,
        F.try_make_timestamp_ntz(
            F.substring(key, 1, 4).try_cast("int"),
            F.substring(key, 5, 2).try_cast("int"),
            F.substring(key, 7, 2).try_cast("int"),
            F.substring(clock, 1, 2).try_cast("int"),
            F.substring(clock, 4, 2).try_cast("int"),
            F.lit(0),
        ),
    )
