"""The staging area: what landed, what can be converted, and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.functions.keys import key_in_name, object_name
from windward.operators.sheets import sheets_to_bronze
from windward.sources.tables import stored
from windward.sources.xlsx import decode_workbooks, inspect_files


def convert_workbooks(listing: DataFrame) -> DataFrame:
    """Staged ``.xlsx`` workbooks to bronze rows, each file independently."""
    rows, _ = decode_workbooks(listing)
    return sheets_to_bronze(rows)


def staging_inventory(listing: DataFrame) -> DataFrame:
    """Every staged file: key, whether it is a workbook that opens, and copies.

    The bodies are read once, for a digest and a trial decode; the rest works on that
    small table.  The smallest other path with the same bytes comes from two aggregations
    per digest (smallest path, then smallest path other than it), so a large group of
    copies is combined map-side rather than gathered in one task.
    """
    files = stored(inspect_files(listing), "staged-files")
    first = files.groupBy("digest").agg(F.min("path").alias("_p1"))
    with_first = files.join(first, "digest")
    second = with_first.where(F.col("path") != F.col("_p1")).groupBy("digest").agg(F.min("path").alias("_p2"))
    name = object_name("path")
    return with_first.join(second, "digest", "left").select(
        "path",
        name.alias("file_name"),
        F.col("path").endswith(".xlsx").alias("is_workbook"),
        key_in_name(name, ".xlsx").alias("file_ts"),
        "length",
        "readable",
        F.when(F.col("path") == F.col("_p1"), F.col("_p2")).otherwise(F.col("_p1")).alias("same_as"),
    )
