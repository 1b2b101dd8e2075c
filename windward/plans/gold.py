"""The gold standings: end-of-day standings by day, kept in step with silver.

Gold is partitioned by day.  A day that has lost all its standings keeps one row without a
series, which readers skip, so that writing a day always replaces it as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.operators.bronze_typing import bronze_to_silver
from windward.operators.silver_view import BOAT, day_of
from windward.operators.standings import daily_standings
from windward.plans.loads import write_gold
from windward.sources.files import read_silver, write_silver
from windward.sources.tables import read_or_empty, stored

STANDINGS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("series", "nation", "sail", "sailor", "file_ts")]
    + [T.StructField("position", T.IntegerType()), T.StructField("dtf", T.FloatType()), T.StructField("gap", T.DoubleType())]
    + [T.StructField("day", T.DateType())]
)


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """The published standings; none before the first refresh."""
    return read_or_empty(spark, gold_dir, STANDINGS_SCHEMA).where("series IS NOT NULL")


def changed_standings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Series and days whose standings differ: ``change``, boats before and after, and how many moved."""
    values = F.struct("file_ts", "position", "dtf", "gap")
    side = lambda is_new: F.max(F.when(F.col("is_new") == is_new, values))
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    boats = both.groupBy(*BOAT, "day").agg(side(False).alias("old"), side(True).alias("new"))
    days = boats.groupBy("series", "day").agg(
        F.count("old").alias("boats_before"), F.count("new").alias("boats_after"),
        F.count_if(F.col("old.position") != F.col("new.position")).alias("moved"),
        F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("differs"),
    )
    change = F.when(F.col("boats_before") == 0, "added").when(F.col("boats_after") == 0, "removed").otherwise("changed")
    return days.where("differs").select("series", "day", change.alias("change"), "boats_before", "boats_after", "moved")


def refresh_gold(bronze: DataFrame, silver_dir: str, gold_dir: str) -> DataFrame:
    """Merge a batch of new and corrected snapshots into silver, then rewrite the gold days that it changes.

    Only days with a snapshot in the batch are looked at.  Returns :func:`changed_standings`.
    After a stop, call it again with the same batch: gold ends up the same.
    """
    spark = bronze.sparkSession
    batch = stored(bronze_to_silver(bronze), "typed-snapshots")
    write_silver(batch, silver_dir)
    days = stored(batch.select(day_of("file_ts").alias("day")).distinct(), "batch-days")
    silver = read_silver(spark, silver_dir)
    touched = silver.join(days, day_of("file_ts") == F.col("day"), "left_semi")
    fresh = stored(daily_standings(touched).select(*STANDINGS_SCHEMA.fieldNames()), "fresh-standings")
    changes = stored(changed_standings(read_gold(spark, gold_dir).join(days, "day", "left_semi"), fresh), "gold-changes")
    changed = changes.select("day").distinct()
    if not changes.isEmpty():
        gone = changed.join(fresh, "day", "left_anti")
        rows = fresh.join(changed, "day", "left_semi").unionByName(gone, allowMissingColumns=True)
        write_gold(rows, gold_dir)
    return changes
