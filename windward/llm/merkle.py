"""Merkle manifest: one digest that vouches for a whole corpus, and a proof for each document.

Each document is a leaf.  The leaves of a group (a language, say) form a tree in which
every ``FAN`` consecutive nodes have one parent, and the groups' top nodes form another
tree above them.  Whoever knows the root can check any document with its proof alone.

The trees are processed forward in time.  Nodes are labelled so that children come before
parents; a node takes the digests sent to its label from a priority queue, and sends its
own digest on to its parent's.  A task does so for a block of ``FAN ** RISE`` nodes with a
queue of its own; what a block sends upwards waits in a table, ordered by label, for the
next pass.  There are as many passes as blocks lie on top of each other: four for 10**10
documents.  A second sweep goes back through the labels in reverse: each node takes the
proof of its parent, adds its own siblings in front, and hands that to its children.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.llm.tables import saved

FAN = 8
#: Levels that one task climbs for a block of nodes.
RISE = 3
_PROOF = "array<struct<before: string, after: string>>"
_BLOCK = f"place div {FAN**RISE}"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, ``:`` and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's own to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def forward(digests: list[str], width: int) -> dict[tuple[int, int], str]:
    """Digests by label ``(level, place)`` of a block's nodes, children first.

    ``width`` is the number of nodes that the whole tree has on the block's lowest level;
    it tells at which level the tree ends.
    """
    queue = [(0, at, at, digest) for at, digest in enumerate(digests)]  # in order, so a heap
    nodes = {}
    while queue:
        level, place, _, digest = queue[0]
        inputs = []
        while queue and queue[0][:2] == (level, place):
            inputs.append(heappop(queue)[3])
        nodes[level, place] = digest = sha256("".join(inputs).encode()).hexdigest() if level else digest
        if level < RISE and width > FAN**level:
            heappush(queue, (level + 1, place // FAN, place, digest))
    return nodes


def backward(nodes: dict[tuple[int, int], str], above: list[dict]) -> dict[tuple[int, int], list[dict]]:
    """Each node's proof, parents first; ``above`` is the proof of the block's top node."""
    proofs = {}
    for level, place in reversed(nodes):
        parent = proofs.get((level + 1, place // FAN))
        if parent is None:
            proofs[level, place] = above
            continue
        run = range(place - place % FAN, place - place % FAN + FAN)
        sent = [(at, nodes[level, at]) for at in run if (level, at) in nodes]
        before, after = ("".join(d for at, d in sent if side(at)) for side in (place.__gt__, place.__lt__))
        proofs[level, place] = [{"before": before, "after": after}, *parent]
    return proofs


def _climb(nodes: DataFrame) -> DataFrame:
    """One pass up: the top node of every block of ``(tree, place, width, digest)``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        width = table["width"][0].as_py()
        top = list(forward(table["digest"].to_pylist(), width).values())[-1]
        values = [table["tree"][0].as_py(), table["block"][0].as_py(), -(-width // FAN**RISE), top]
        return pa.table([[v] for v in values], names=["tree", "place", "width", "digest"])

    rows = nodes.select("tree", "place", "width", "digest", F.expr(_BLOCK).alias("block"))
    tops = rows.groupBy("tree", "block").applyInArrow(run, "tree string, place long, width long, digest string")
    return saved(tops, "merkle-nodes")


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """One pass down: each node's ``proof``, from its block's top node in ``above``, with that one's other columns."""
    handed = [f for f in above.schema if f.name not in ("tree", "place")]
    schema = T.StructType([f for f in nodes.schema] + handed)

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place").drop_columns("block")
        known = forward(table["digest"].to_pylist(), table["width"][0].as_py())
        proofs = backward(known, top["proof"][0].as_py())
        for f in handed:
            values = [proofs[0, at] for at in range(len(table))] if f.name == "proof" else top[f.name].to_pylist() * len(table)
            table = table.append_column(f.name, pa.array(values, _STEPS if f.name == "proof" else pa.string()))
        return table

    tops = above.withColumnRenamed("place", "block").groupBy("tree", "block")
    return nodes.withColumn("block", F.expr(_BLOCK)).groupBy("tree", "block").cogroup(tops).applyInArrow(run, schema)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` in the given order: ``place`` from 0, and ``width``, how many there are.

    Rows are sorted over the whole cluster, so a tree may span any number of tasks.
    """
    ordered = rows.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id())
    ordered = saved(ordered, "merkle-order").withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the top nodes of their blocks, up to one node a tree."""
    layers, width = [leaves], leaves.agg(F.max("width")).first()[0] or 1
    while width > 1:
        layers.append(_climb(layers[-1]))
        width = -(-width // FAN**RISE)
    return layers


def merkle_manifest(
    docs: DataFrame, fields: list[str], group: str = "lang", order: str = "doc_id", keep: list[str] | None = None
) -> DataFrame:
    """Per row of ``docs``: ``doc`` (its columns ``keep``), ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the digest of the columns ``fields``.  Leaves with the same ``group`` (null is
    one of its own) form a tree in ascending ``order``, null first; rows that tie are
    ordered by their digest, and rows that repeat are leaves each.  The groups' top nodes
    form the tree of the ``root``, null first, then by UTF-8 bytes.  A lone node is its own
    top.  A ``proof`` lists, level by level, the siblings left and right of the path to the
    root; :func:`folded_root` follows it.  Null and empty texts are told apart, texts of any
    length are digested where they are read and never moved, other columns play no part, and
    an empty table gives an empty manifest.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        name.alias("tree"), F.struct(*(keep or [order])).alias("doc"), F.col(order).alias("rank"),
        record_digest(*[F.col(c) for c in fields]).alias("digest"),
    )
    trees = _layers(saved(_placed(saved(leaves, "merkle-leaves"), "rank", "digest").drop("rank"), "merkle-places"))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    forest = _layers(saved(_placed(tops, "name"), "merkle-tops"))
    above = forest[-1].select("tree", "place", F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("root"))
    for nodes in reversed(forest):
        proven = _descend(nodes, above)
        above = proven.select("tree", "place", "proof", "root")
    above = proven.selectExpr("name AS tree", "0L AS place", "proof", "root", "digest AS subroot")
    for nodes in reversed(trees):
        proven = _descend(nodes, above)
        above = proven.select("tree", "place", "proof", "root", "subroot")
    return proven.select("doc", F.col("digest").alias("leaf"), "subroot", "root", "proof")
