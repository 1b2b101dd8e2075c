"""Connected components in a number of rounds that grows with the logarithm of the diameter.

A round links each node's larger neighbours, and then its smaller ones, to the
smallest node among them.  Both steps keep every component whole, and they end in
stars around the smallest nodes.  Minima are combined map-side, so a hub node does
not gather its neighbours first, and the links are checkpointed every round to the
session's checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.config import shared_dir


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes``: one column ``id`` (BIGINT, distinct).  ``edges``: ``src`` and
    ``dst`` ids, taken as undirected.  Returns ``(id, component)``.
    """
    _ensure_checkpoint_dir(nodes)
    links = edges.where("src <> dst").selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    links = links.distinct().checkpoint()
    while True:
        both = links.unionByName(links.selectExpr("dst AS src", "src AS dst"))
        least = both.groupBy("src").agg(F.min("dst").alias("low")).selectExpr("src", "least(src, low) AS low")
        larger = both.join(least, "src").where("dst > src AND dst <> low").selectExpr("dst AS src", "low AS dst")
        larger = larger.distinct().checkpoint()
        least = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(least, "src").where("dst <> low").selectExpr("dst AS src", "low AS dst")
        found = smaller.unionByName(least.selectExpr("src", "low AS dst")).distinct().checkpoint()
        if found.exceptAll(links).isEmpty() and links.exceptAll(found).isEmpty():
            break
        links = found
    labels = found.selectExpr("src AS id", "dst AS component")
    return nodes.select("id").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
