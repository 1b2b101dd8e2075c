"""Column expressions on texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATORS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text, unchanged: an empty array for null or blank texts."""
    bare = F.trim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text as BIGINT; null has none."""
    return F.size(words(text)).cast("long")
