"""Cleaning of decoded sheet cells, as the converter reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that a spreadsheet reader treats as a missing value when they
# are the whole cell (the defaults of the pandas Excel/CSV readers).
NULL_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Leading or trailing Unicode white space (tab and no-break space
# included) or the separators U+001C..U+001F: what Python's str.strip()
# removes.  (?U) makes \s Unicode-aware in Java regular expressions.
_STRIP = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space like Python's ``str.strip``."""
    return F.regexp_replace(_col(c), _STRIP, "")


def clean_cell(c) -> Column:
    """Normalise one body cell.

    A raw value equal to a null marker becomes NULL.  Otherwise each CR LF
    pair and each remaining CR or LF becomes one space, the ends are
    stripped, inner spaces are kept and an empty result is NULL.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, r"\r\n|\r|\n", " ")
    stripped = strip_space(spaced)
    return F.when(c.isNull() | c.isin(NULL_MARKERS), F.lit(None).cast("string")).otherwise(
        F.when(stripped != "", stripped)
    )


def clean_label(c) -> Column:
    """Normalise a header label: a run of line breaks becomes one space."""
    c = _col(c)
    stripped = strip_space(F.regexp_replace(c, r"[\r\n]+", " "))
    return F.when(stripped != "", stripped)


def clean_cells(cells) -> Column:
    """:func:`clean_cell` applied to every element of an array of cells."""
    return F.transform(_col(cells), clean_cell)


def row_text(cells) -> Column:
    """A row's cells joined by single spaces, a missing cell read as ``nan``."""
    return F.array_join(_col(cells), " ", "nan")
