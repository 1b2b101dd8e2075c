"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards of bounded size.  Each shard is cut into a
KD-tree by median splits along its widest axis, and every leaf keeps the tight box
around its vectors.  No vector of a box can score above the product of the query
with the box's best corner, so a query visits leaves best first and stops at the
first whose bound cannot reach its k-th best score so far.  One shard is searched
first; the k-th scores found there start the search of all others.

Queries travel in blocks, so the work is divided over (shard, block) pairs, and a
task holds one shard and one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.llm.tables import saved

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 128
_NONE = -(1 << 62)

_BLOCK = pa.schema([("part", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; shorter vectors are filled up with zeros.

    Raises if the inner product of two such vectors might not fit in 64 bits.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), max(lengths.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(values * scale)
    most = np.sqrt(2.0**62 / out.shape[1])
    if np.abs(out).max(initial=0) > most:
        raise ValueError(f"a component is beyond {most / scale:.0f}, so scores may not fit in 64 bits")
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers: in doubles where these are exact, else in integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def leaf_order(vectors: np.ndarray) -> np.ndarray:
    """Row order that puts each KD-tree leaf's rows together, ``LEAF_ROWS`` to a leaf but for the last."""
    order, waiting = np.arange(len(vectors)), [(0, len(vectors))]
    while waiting:
        a, b = waiting.pop()
        if b - a <= LEAF_ROWS:
            continue
        rows = vectors[order[a:b]]
        axis = int(np.argmax(rows.max(axis=0) - rows.min(axis=0)))
        middle = -(-(b - a) // LEAF_ROWS) // 2 * LEAF_ROWS
        order[a:b] = order[a:b][np.argpartition(rows[:, axis], middle)]
        waiting += [(a, a + middle), (a + middle, b)]
    return order


def search_shard(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best rows of a shard that score ``least`` or more.

    ``ids`` and ``vectors`` are in leaf order.  In each round every query takes its
    next best leaf, and queries at the same leaf are scored together.
    """
    starts = np.arange(0, len(ids), LEAF_ROWS)
    low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds += np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T * 1e-12  # more than rounding can take away
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_scores, best_ids = np.full((len(queries), k), _NONE), np.full((len(queries), k), _NONE)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        leaf = order[active, turn]
        # An equal score may still win by its smaller id, so only lower bounds end a search.
        going = bounds[active, leaf] >= np.maximum(best_scores[active, -1], least[active])
        active, leaf = active[going], leaf[going]
        for at in np.unique(leaf):
            rows, inside = active[leaf == at], slice(starts[at], starts[at] + LEAF_ROWS)
            scores = products(queries[rows], vectors[inside])
            names = np.broadcast_to(ids[inside], scores.shape)
            scores = np.where((names == query_ids[rows, None]) | (scores < least[rows, None]), _NONE, scores)
            scores, names = np.hstack([best_scores[rows], scores]), np.hstack([best_ids[rows], names])
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best_scores[rows] = np.take_along_axis(scores, top, 1)
            best_ids[rows] = np.take_along_axis(names, top, 1)
    return best_scores, best_ids


def _finite(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _blocks(vectors: DataFrame, rows_each: int, tree: bool, scale: int) -> DataFrame:
    """Deal rows by a hash of their id into binary blocks of about ``rows_each`` rows."""
    usable = vectors.select("id", "vector").where(F.col("id").isNotNull() & _finite(F.col("vector")))
    parts = max(1, -(-vectors.count() // rows_each))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        rows, ids = scaled(table["vector"].combine_chunks(), scale), table["id"].to_numpy()
        order = leaf_order(rows) if tree else np.arange(len(ids))
        return pa.table([[key[0].as_py()], [ids[order].tobytes()], [rows[order].astype("<f8").tobytes()]], schema=_BLOCK)

    dealt = usable.withColumn("part", F.pmod(F.xxhash64("id", F.lit(tree)), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(build, "part long, ids binary, vectors binary")


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id, rank, vec_id, score``.

    Both inputs have ``id`` and ``vector``; ids of queries are distinct.  Components
    count as ``floor(scale * x)``, and the score is the integer inner product; ties go
    to the smaller id, and a query never finds its own id.  Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part.  A
    vector shorter than others is filled up with zeros.  Large components count in full; it is
    an error if they are so large that a score may not fit in 64 bits.  Candidates that repeat an id
    count each.  An empty side gives an empty result.
    """
    shards = saved(_blocks(candidates, SHARD_ROWS, True, scale), "vector-shards")
    blocks = saved(_blocks(queries.dropDuplicates(["id"]), BLOCK_ROWS, False, scale), "query-blocks")
    blocks = blocks.select(F.col("part").alias("block"), F.col("ids").alias("asked"), F.col("vectors").alias("asked_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(b.num_rows)):
            ids, asked = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["asked"], np.int64)
            rows = np.frombuffer(pair["vectors"], "<f8").reshape(len(ids), -1)
            wanted = np.frombuffer(pair["asked_vectors"], "<f8").reshape(len(asked), -1)
            width = min(rows.shape[1], wanted.shape[1])  # beyond it, one side is zero
            known = dict(zip(pair["known"] or (), pair["least"] or ()))
            least = np.array([known.get(q, _NONE + 1) for q in asked.tolist()], np.int64)
            scores, names = search_shard(wanted[:, :width], asked, least, ids, rows[:, :width], k)
            found = scores > _NONE
            values = np.repeat(asked, found.sum(axis=1)), names[found], scores[found]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], schema=_FOUND)

    def searched(shards: DataFrame, blocks: DataFrame) -> DataFrame:
        pairs = shards.crossJoin(blocks)  # whole blocks: each pair of rows is one unit of work
        return pairs.repartition("part", "block").mapInArrow(search, "query_id long, vec_id long, score long")

    nothing = F.array().cast("array<long>")
    first = F.col("part") == 0
    opening = saved(searched(shards.where(first), blocks.withColumns({"known": nothing, "least": nothing})), "first-scores")
    reached = opening.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
    parts = F.pmod(F.xxhash64("query_id", F.lit(False)), F.lit(max(1, -(-queries.count() // BLOCK_ROWS))))
    bounds = reached.groupBy(parts.alias("block")).agg(
        F.collect_list("query_id").alias("known"), F.collect_list("least").alias("least")
    )  # one block's queries each
    found = opening.unionByName(searched(shards.where(~first), blocks.join(bounds, "block", "left")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
