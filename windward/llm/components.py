"""Connected components of a large graph, in few rounds.

Every node points to the smallest node it knows of.  A round lets each node tell
its neighbours, and then follows pointers of pointers, so distances halve and the
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.llm.tables import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, root)`` for each node of the undirected ``links (a, b)``: the smallest node within reach.

    Alternates two steps on the links themselves: each node's larger neighbours, then
    its smaller ones, are linked to the smallest of them.  Both keep components whole
    and end in stars around the smallest nodes.  Sums are combined before shuffles.
    """
    links = saved(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while True:
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        large = saved(large, "links-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b AS a", "m AS b").where("a <> b").unionByName(
            least.selectExpr("a", "m AS b")
        )
        small = saved(small.distinct(), "links-small")
        # Done once every node has one root and no root has another.
        seen = small.select("a").unionByName(small.select(F.col("b").alias("a")).distinct())
        if seen.groupBy("a").count().where("count > 1").isEmpty():
            return small.selectExpr("a AS id", "b AS root")
        links = small
