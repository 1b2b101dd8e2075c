"""Keep every series' published standings current while workbooks land.

Each micro-batch converts its workbooks, types them, replaces their snapshots in silver,
and then works out the standings of the series it touched from silver itself.  So a late
workbook never brings back older standings, a corrected one shows at once, and the order
and size of batches do not matter.  Standings are published as one whole table, in which a
series' old rows make way for its new ones, even where none are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from windward.functions.keys import series_of
from windward.operators.bronze_typing import bronze_to_silver
from windward.operators.standings import standings_at
from windward.sources.files import read_silver, write_silver
from windward.sources.tables import stored
from windward.streaming import staging_to_bronze
from windward.streaming.ledger import current_table, write_table

STANDINGS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("series", "nation", "sail", "sailor", "file_ts")]
    + [T.StructField("position", T.IntegerType()), T.StructField("dtf", T.FloatType()), T.StructField("gap", T.DoubleType())]
)


def read_standings(spark: SparkSession, standings_dir: str) -> DataFrame:
    """The published standings."""
    return current_table(spark, standings_dir, STANDINGS_SCHEMA)


def publish(silver: DataFrame, standings_dir: str, batch_id: int) -> None:
    """Replace the published standings of the series in ``silver`` by those that it gives."""
    named = silver.withColumn("series", series_of("file_name"))
    published = read_standings(silver.sparkSession, standings_dir)
    others = published.join(named.select("series").distinct(), "series", "left_anti")
    rows = others.unionByName(standings_at(silver)).select(*STANDINGS_SCHEMA.fieldNames())
    write_table(stored(rows, "standings"), standings_dir, batch_id)


def start(
    spark: SparkSession,
    staging_dir: str,
    silver_dir: str,
    target: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the job on the table ``staging_dir``; ``silver_dir`` holds the silver so far and is brought up to date.

    ``target`` keeps ``bronze``, ``outcomes``, ``standings`` and the checkpoint.  The first
    start publishes the standings of the silver there is.
    """
    standings_dir = f"{target}/standings"
    if read_standings(spark, standings_dir).isEmpty():
        publish(read_silver(spark, silver_dir), standings_dir, -1)

    def load(bronze: DataFrame, batch_id: int) -> None:
        typed = stored(bronze_to_silver(bronze), "typed-snapshots")
        write_silver(typed, silver_dir)
        touched = typed.select(series_of("file_name").alias("_series")).distinct()
        history = read_silver(spark, silver_dir)
        history = history.join(touched, series_of("file_name") == F.col("_series"), "left_semi")
        publish(history, standings_dir, batch_id)

    return staging_to_bronze.start(
        spark, staging_dir, f"{target}/bronze", f"{target}/outcomes", f"{target}/checkpoint",
        max_files_per_trigger, available_now, load,
    )
