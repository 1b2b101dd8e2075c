"""Linking spelling and numbering variants of the same boat across races.

A variant is a distinct (nation, sail, sailor).  Variants sharing a
normalised sail number or a normalised sailor name are the same identity,
transitively.  The graph is bipartite (variant to key), so a key shared by
many variants adds one edge per variant, never one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.operators.graph import connected_components
from windward.operators.silver_view import boat_order_key


def sail_key(c) -> F.Column:
    return F.regexp_replace(F.upper(c), r"[^A-Z0-9]", "")


def sailor_key(c) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def boat_identities(silver: DataFrame) -> DataFrame:
    """One row per variant with its identity (smallest variant) and group size."""
    variants = silver.select("nation", "sail", "sailor").distinct()
    ids = variants.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    keys = ids.select(
        "id",
        F.explode(
            F.array(
                F.when(F.coalesce(sail_key("sail"), F.lit("")) != "", F.concat(F.lit("s:"), sail_key("sail"))),
                F.when(F.coalesce(sailor_key("sailor"), F.lit("")) != "", F.concat(F.lit("n:"), sailor_key("sailor"))),
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    # Each key becomes a node too; its id is the smallest variant id holding it.
    key_nodes = keys.groupBy("key").agg(F.min("id").alias("key_id"))
    edges = keys.join(key_nodes, "key").select(F.col("id").alias("src"), F.col("key_id").alias("dst"))
    labels = connected_components(ids.select("id"), edges)
    labelled = ids.join(labels, "id")
    order = boat_order_key()
    groups = labelled.groupBy("component").agg(
        F.min_by(F.struct("nation", "sail", "sailor"), order).alias("first"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return labelled.join(groups, "component").select(
        "nation",
        "sail",
        "sailor",
        F.col("first.nation").alias("id_nation"),
        F.col("first.sail").alias("id_sail"),
        F.col("first.sailor").alias("id_sailor"),
        "group_size",
    )
