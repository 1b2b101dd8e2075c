"""Remove long passages that an earlier document already has.

The corpus is read as a de Bruijn graph whose edges are runs of 25 words.  Only the
least edge of every 26 in a row is kept: two equal passages of 50 words always keep
the same one, so a thirteenth of all edges finds every repeat.  Edges that occur in
two documents or more are brought back to their places, and a document's successive
places are compacted into one path.  Only along these paths are the full 50-word
windows compared, and their source coordinates say what to remove.

Whole copies are settled first by a digest of the text, so a page that is copied a
million times never sends its windows anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.llm.tables import saved
from windward.llm.words import hash_words, slices, string_bytes, window_hashes

_KEY = ["doc_id", "text_key"]


def _reach(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def sampled_edges(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of ``window // 2`` words that are the least of some ``window`` words."""
    edges, span = window_hashes(hashes, window // 2), window - window // 2 + 1
    if len(edges) < span:
        return np.zeros(0, np.int64), edges[:0]
    least = _reach(edges, span, np.minimum)
    around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    places = np.flatnonzero(_reach(around, span, np.maximum) == edges)
    return places, edges[places]


def _edges(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key, place, edge)`` for every sampled run of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            hashes, first, _, _ = hash_words(batch.column("text"))
            places, edges = sampled_edges(hashes, window)
            row = np.searchsorted(first, places, "right") - 1
            inside = places + window // 2 <= first[row + 1]
            places, edges, row = places[inside], edges[inside], row[inside]
            keys = [batch.column(c).take(pa.array(row)) for c in _KEY]
            values = pa.array((places - first[row]).astype(np.int32)), pa.array(edges.view(np.int64))
            yield pa.RecordBatch.from_arrays([*keys, *values], names=[*_KEY, "place", "edge"])

    return docs.mapInArrow(run, "doc_id long, text_key long, place int, edge long")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key, place, words)`` for the windows that hold one of the text's ``places``."""
    before = window - window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            hashes, first, _, _ = hash_words(batch.column("text"))
            windows = window_hashes(hashes, window)
            marks = np.zeros(len(hashes) + window + 2, np.int32)
            found = batch.column("places")
            at = found.flatten().to_numpy() + np.repeat(first[:-1], np.diff(found.offsets.to_numpy()))
            np.add.at(marks, np.maximum(at - before, 0), 1)
            np.add.at(marks, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(marks)[: len(windows)] > 0)
            row = np.searchsorted(first, starts, "right") - 1
            inside = starts + window <= first[row + 1]
            starts, row = starts[inside], row[inside]
            keys = [batch.column(c).take(pa.array(row)) for c in _KEY]
            values = pa.array((starts - first[row]).astype(np.int32)), pa.array(windows[starts].view(np.int64))
            yield pa.RecordBatch.from_arrays([*keys, *values], names=[*_KEY, "place", "words"])

    return docs.select(*_KEY, "text", "places").mapInArrow(run, "doc_id long, text_key long, place int, words long")


def _rewritten(docs: DataFrame, window: int) -> DataFrame:
    """Join each text's remaining words by single spaces: ``kept_text, n_words, n_removed`` beside ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = string_bytes(batch.column("text"))
            texts, counts, gone = [], [], []
            rows = zip(offsets, offsets[1:], batch.column("copy").to_pylist(), batch.column("starts"))
            for a, b, copy, starts in rows:
                words = data[a:b].tobytes().split()  # bytes are split at exactly the six separators
                counts.append(len(words))
                if copy and len(words) >= window:
                    words = []
                elif starts.is_valid:
                    marks = np.zeros(len(words) + window + 1, np.int32)
                    starts = starts.values.to_numpy()
                    marks[starts] += 1
                    marks[starts + window] -= 1
                    words = [w for w, covered in zip(words, np.cumsum(marks).tolist()) if not covered]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            values = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *values], names=["doc", "kept_text", "n_words", "n_removed"])

    schema = docs.select("doc").schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return docs.select("doc", "text", "copy", "starts").mapInArrow(run, schema)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words that also start in a document
    with a smaller ``doc_id``; repeats within one document stay.  What is left is judged
    on the input, and joined by single spaces.  A null text counts as empty.  Rows
    without ``doc_id`` are left whole and make no others go; rows that share a
    ``doc_id`` do not count as earlier than each other.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    # Two hashes with different seeds: 128 bits tell any number of texts apart.
    known = keyed.where("doc_id IS NOT NULL").select(*_KEY, F.xxhash64(F.lit(1), "text").alias("more"))
    known = saved(known.distinct(), "text-digests")
    firsts = known.groupBy("text_key", "more").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = known.join(firsts, ["text_key", "more"]).where("doc_id > first").select(*_KEY, F.lit(True).alias("copy"))
    copies = saved(copies, "whole-copies")

    edges = _edges(keyed.where("doc_id IS NOT NULL"), window)
    shared = edges.groupBy("edge").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("edge")
    paths = edges.join(shared, "edge").groupBy(*_KEY).agg(F.collect_set("place").alias("places"))
    paths = saved(paths.join(copies, _KEY, "left_anti"), "repeated-paths")

    windows = saved(_windows(keyed.join(paths.hint("merge"), _KEY), window), "path-windows")
    first = windows.groupBy("words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(first, "words").where("doc_id > first")
    starts = later.groupBy(*_KEY).agg(F.collect_set("place").alias("starts"))
    removed = saved(starts.withColumn("copy", F.lit(False)).unionByName(copies, allowMissingColumns=True), "removed-words")

    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"))
    removed = removed.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    return _rewritten(rows.join(removed.hint("merge"), ["id", "key"], "left"), window)
