"""Near-duplicate documents by an LSH forest of MinHash signatures.

1. Documents with the same set of word shingles form a class, and one stands for it.
2. Each of these gets a MinHash signature, cut into several trees.  A tree sorts the
   documents by its part of the signature, so those with the longest common prefix
   are neighbours.  Where many share a short prefix, longer ones decide who is next
   to whom: the depth adapts to how dense a region is.
3. Each document is first compared with the most typical ones of its regions.  That
   settles large groups with one pair a copy, and finds copies that are close to their
   original but not to each other.
4. Documents still apart are then compared with their next neighbours in every tree.
5. Both kinds of pairs are confirmed on their full shingle sets, and links are followed
   to the smallest ``doc_id`` within reach.
6. Regions that still hold separate groups are searched again, with the signature cut
   into other trees, until a round links nothing more.

A group of *n* copies gives candidates in proportion to *n*, never all its pairs.
Trees are sorted over the whole cluster by the full signature part, and neighbours
are found along that order, so no region has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.llm.components import smallest_reachable
from windward.llm.tables import saved
from windward.llm.words import hash_words, mixed, slices, window_hashes

TREES, DEPTH = 16, 6
#: How many documents after it in a tree's order each one is compared with.
NEIGHBOURS = 6
#: Shared prefix from which documents are neighbours at all, and form a region.
REGION = 2
#: Pairs whose sketches agree this much less than expected at the threshold are not worth
#: confirming: four standard deviations of an estimate from all hash functions.
SLACK = 0.13
#: Strides through the signature that reach every value; each gives other trees.
STRIDES = [n for n in range(1, TREES * DEPTH) if gcd(n, TREES * DEPTH) == 1]
_SALTS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))
_ODD = np.uint64(0xD6E8FEB86659FD93)
_OF_DOC = ["doc_id", "root", "n_shingles", "sketch"]


def shingle_sets(hashes: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles; a text of fewer words is one shingle, without words none."""
    windows, sets = window_hashes(hashes, width), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(windows[a : b - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(window_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Per non-empty set, its least value under each of ``TREES * DEPTH`` hash functions, as 32 bits."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_SALTS)), np.uint32)
    for k, salt in enumerate(_SALTS):
        out[:, k] = np.minimum.reduceat((values ^ salt) * _ODD >> np.uint64(32), starts)
    return out


def sketches(signed: np.ndarray) -> np.ndarray:
    """Two bits of each hash value, four values to a byte: equal values agree, others do in one of four cases."""
    bits = (signed & np.uint32(3)).astype(np.uint8).reshape(len(signed), -1, 4)
    return bits @ np.array([1, 4, 16, 64], np.uint8)


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and shingle sets of the texts that have words."""
    for batch in slices(batches, "text", 2 << 20):
        hashes, first, _, _ = hash_words(batch.column("text"), lower=True)
        pairs = zip(batch.column("doc_id").to_pylist(), shingle_sets(hashes, first, width))
        if pairs := [p for p in pairs if len(p[1])]:
            yield tuple(map(list, zip(*pairs)))


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Per document with words: its shingle set's size, a 128-bit digest of it, its signature and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _batches(batches, width):
            digests = [[int(mixed(x + np.uint64(s)).sum().astype(np.int64)) for x in sets] for s in (0, 1)]
            signed = signatures(sets)
            values = [pa.array(c, pa.int64()) for c in (ids, [len(x) for x in sets], *digests)]
            values += [pa.array([r.tobytes() for r in m], pa.binary()) for m in (signed.astype(">u4"), sketches(signed))]
            names = ["doc_id", "n_shingles", "digest", "more", "signature", "sketch"]
            yield pa.RecordBatch.from_arrays(values, names=names)

    schema = "doc_id long, n_shingles long, digest long, more long, signature binary, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _open_entries(docs: DataFrame, stride: int) -> DataFrame:
    """Tree entries ``(tree, key, doc_id, root, n_shingles, sketch)`` of the regions that hold more than one ``root``."""
    place = lambda k: 4 * (k * stride % (TREES * DEPTH)) + 1
    key = lambda tree: F.concat(*[F.substring("signature", place(tree * DEPTH + d), 4) for d in range(DEPTH)])
    keys = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), key(t).alias("key")) for t in range(TREES)]))
    trees = docs.select("doc_id", "root", "n_shingles", "sketch", keys.alias("k")).select("k.*", *_OF_DOC)
    trees = trees.withColumn("region", F.xxhash64("tree", F.substring("key", 1, 4 * REGION)))
    crowded = trees.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    entries = trees.join(saved(crowded.select("region"), "open-regions"), "region")
    return saved(entries.drop("region"), "open-entries")


def _likely(x: pa.RecordBatch, y: pa.RecordBatch, share: float) -> pa.Array:
    """Which rows of ``x`` and ``y`` may be linked: sizes allow it and signatures do not speak against it."""
    a, b = (np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint8).reshape(-1, TREES * DEPTH // 4) for t in (x, y))
    differ = np.bitwise_count(((a ^ b) | (a ^ b) >> 1) & 0x55).sum(axis=1)
    sizes = [t["n_shingles"].to_numpy() for t in (x, y)]
    usual = share + (1 - share) / 4
    return pa.array((np.minimum(*sizes) >= share * np.maximum(*sizes)) & (1 - differ / len(_SALTS) >= usual - SLACK))


def _neighbours(entries: DataFrame, share: float) -> DataFrame:
    """Likely pairs ``(a, b)`` of documents close to each other in the order ``(tree, key)`` with a common prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            batch = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            keys = np.frombuffer(b"".join(batch["key"].to_pylist()), f"S{4 * REGION}").reshape(-1, DEPTH // REGION)[:, 0]
            tree, roots = batch["tree"].to_numpy(), batch["root"].to_numpy()
            for step in range(1, NEIGHBOURS + 1):
                apart = (keys[:-step] == keys[step:]) & (tree[:-step] == tree[step:]) & (roots[:-step] != roots[step:])
                at = np.flatnonzero(apart)
                x, y = batch.take(pa.array(at)), batch.take(pa.array(at + step))
                linked = _likely(x, y, share)
                yield pa.RecordBatch.from_arrays([t["doc_id"].filter(linked) for t in (x, y)], names=["a", "b"])
            last = batch.slice(max(len(keys) - NEIGHBOURS, 0))

    pairs = entries.orderBy("tree", "key").mapInArrow(run, "a long, b long")
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _with_typical(entries: DataFrame, share: float) -> DataFrame:
    """Likely pairs of each document ``a`` with its region's typical one, ``b``.

    That is the one whose whole signature agrees best with what is usual: it has the
    most frequent key of its region in the largest number of trees.  An original does
    so in all of them, its copies only where none of their changes shows.
    """
    region = ["tree", "region"]
    entries = entries.withColumn("region", F.substring("key", 1, 4 * REGION))
    counts = entries.groupBy(*region, "key").agg(F.count("*").alias("n"))
    usual = saved(counts.groupBy(*region).agg(F.max_by("key", F.struct("n", "key")).alias("key")), "usual-keys")
    agreeing = entries.join(usual, [*region, "key"]).groupBy(*_OF_DOC).agg(F.collect_list(F.struct(*region)).alias("at"))
    best = F.max_by(F.struct(*_OF_DOC), F.struct("n", -F.col("doc_id")))
    agreeing = agreeing.select(F.size("at").alias("n"), *_OF_DOC, F.explode("at").alias("at")).select("*", "at.*")
    typical = saved(agreeing.groupBy(*region).agg(best.alias("y")), "typical-documents")
    pairs = entries.select(*region, F.struct(*_OF_DOC).alias("x")).join(typical, region).where("x.root <> y.root")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (pa.RecordBatch.from_struct_array(batch[side]) for side in "xy")
            linked = _likely(x, y, share)
            yield pa.RecordBatch.from_arrays([t["doc_id"].filter(linked) for t in (x, y)], names=["a", "b"])

    return pairs.select("x", "y").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have ``100 * intersection >= percent * union``."""
    pairs = saved(pairs.distinct(), "near-pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _batches(batches, width):
            values = [pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(values, names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sets = saved(texts.mapInArrow(build, "doc_id long, shingles binary"), "shingle-sets")
    of = lambda side, name: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(name))
    both = pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y")
    return saved(both.mapInArrow(compare, "a long, b long"), "near-links")


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of documents with the ``root`` that each is linked with so far, at first itself."""
    joined = rows.drop("root").join(roots, F.col("doc_id") == F.col("id"), "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id")).drop("id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs``.

    Documents are linked if the sets of their ``width``-word shingles (ASCII letters
    in lower case) overlap by ``percent`` of their union.  A text with fewer words is
    one shingle.  Null and empty texts have none and are linked with nothing; neither
    is a row without ``doc_id``, whose ``component_id`` is null and which is kept.
    Rows that share a ``doc_id`` stay or go together.  Texts of any length count whole,
    other columns are ignored, and an empty table gives an empty result.
    """
    signed = saved(_signed(docs, width), "signatures")
    same = ["digest", "more", "n_shingles"]
    classes = signed.where("doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("class"), F.min_by(F.struct("signature", "sketch"), "doc_id").alias("of")
    )
    classes = saved(classes.select(*same, "class", "of.*"), "shingle-classes")
    roots = docs.sparkSession.createDataFrame([], "id long, root long")
    for stride in cycle(STRIDES):
        entries = _open_entries(_rooted(classes.withColumnRenamed("class", "doc_id"), roots), stride)
        pairs, links = _with_typical(entries, percent / 100), roots.selectExpr("id AS a", "root AS b")
        if stride == 1:  # large groups first: those linked with one document need no other comparison
            links = _confirmed(pairs, docs, width, percent)
            hubs = links.unionByName(links.selectExpr("b AS a", "b")).groupBy(F.col("a").alias("id"))
            entries, pairs = _rooted(entries, hubs.agg(F.min("b").alias("root"))), links.limit(0)
        found = _confirmed(pairs.union(_neighbours(entries, percent / 100)), docs, width, percent)
        if stride > 1 and found.isEmpty():
            break
        roots = smallest_reachable(links.union(found))
    grouped = classes.join(roots, F.col("class") == F.col("id"), "left").select(
        *same, F.coalesce("root", "class").alias("component_id")
    )
    own = signed.select("doc_id", *same).join(grouped, same).select("doc_id", "n_shingles", "component_id")
    own = own.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    return docs.select("doc_id").join(own, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
