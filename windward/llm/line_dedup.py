"""Delete later copies of repeated runs of lines.

A suffix array over the corpus as a sequence of lines, sorted one line deeper at a
time: every position gets a rank that orders it by the line that starts there, then
by the first two lines and so on.  Each step sorts the distinct pairs of ranks over
the whole cluster and numbers them in order, so equal runs have equal ranks, and
ranks need no counting across tasks.

A repeated run is deleted if it has ``min_words`` words, in however few lines, or
``min_lines`` lines, however short.  So the array is sorted to that depth only: longer
runs are made up of overlapping ones.  At each depth, the first position of a rank
stays and the others are later copies.

Only lines that occur more than once can begin such a run, so all others leave
after the first grouping.  Hot lines are combined before every shuffle, and joins
on them are plain equi-joins, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.llm.tables import saved
from windward.llm.text import word_count

_TEXT = ["doc_id", "text_key"]


def _text_key() -> Column:
    """Tells apart rows that share a ``doc_id``; rows that also share their text count as one document."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _ranked(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by ``rank``: equal for equal keys, and in the keys' order; ``later`` is false for its first position.

    Only keys that occur at two positions or more get one; other positions go.
    """
    at = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "place")
    repeated = positions.groupBy(*keys).agg(F.count("*").alias("n"), F.min(at).alias("first")).where("n > 1").orderBy(*keys)
    ranks = saved(repeated.select(*keys, "first", F.monotonically_increasing_id().alias("rank")), "line-ranks")
    ranked = positions.join(ranks, keys).withColumn("later", at > F.col("first"))
    return saved(ranked.select(*_TEXT, "place", "words", "end_words", "rank", "later"), "line-positions")


def _longer(positions: DataFrame) -> DataFrame:
    """Pair each rank (``head``) with the one a line later in its text (``then``); positions without one go.

    ``words`` counts the words of the longer run, ``end_words`` those of its last line.
    """
    ahead = Window.partitionBy(*_TEXT).orderBy("place").rangeBetween(1, 1)
    pairs = positions.select(
        *_TEXT, "place", "words", F.col("rank").alias("head"), F.max("rank").over(ahead).alias("then"),
        F.max("end_words").over(ahead).alias("end_words"),
    )
    return pairs.where(F.col("then").isNotNull()).withColumn("words", F.col("words") + F.col("end_words"))


def later_copies(docs: DataFrame, min_lines: int = 3, min_words: int = 5) -> DataFrame:
    """Lines to delete: ``(doc_id, text_key, places)``, with the places in ascending order.

    A line goes if it lies in a run of ``min_lines`` lines or ``min_words`` words that
    also starts at an earlier place: in a document with a smaller ``doc_id`` (null comes last), or
    further up in the same one.
    """
    lines = docs.select("doc_id", _text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    # Two hashes with different seeds: 128 bits tell any number of lines apart.
    hashed = lines.select(
        *_TEXT, "place", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"),
        F.coalesce(word_count(F.col("line")), F.lit(0)).cast("long").alias("words"),
    ).withColumn("end_words", F.col("words"))
    positions, covered = _ranked(saved(hashed.distinct(), "lines"), ["a", "b"]), None
    for depth in range(1, min_lines + 1):
        if depth > 1:
            positions = _ranked(_longer(positions), ["head", "then"])
        copies = positions.where("later").where(F.lit(depth == min_lines) | (F.col("words") >= min_words))
        places = F.sequence(F.col("place"), F.col("place") + (depth - 1))
        copies = copies.select(*_TEXT, F.explode(places).alias("place"))
        covered = copies if covered is None else covered.union(copies)
    return covered.groupBy(*_TEXT).agg(F.sort_array(F.collect_set("place")).alias("places"))


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at the sorted ``places``: the slices between them, joined again."""

    def kept(parts: Column) -> Column:
        lines, ends = parts["lines"], F.concat(parts["places"], F.array(F.size(parts["lines"])))
        after = lambda i: F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))
        return F.flatten(F.transform(ends, lambda end, i: F.slice(lines, after(i) + 1, end - after(i))))

    parts = F.array(F.struct(F.split(text, "\n").alias("lines"), places.alias("places")))
    return F.array_join(F.element_at(F.transform(parts, kept), 1), "\n")


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 5) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``kept_text`` and ``n_removed``, the number of deleted lines.

    A null text stays null, and an empty one is a single empty line.  Rows that repeat
    both ``doc_id`` and ``text`` count as one document and get the same result.
    """
    places = later_copies(docs, min_lines, min_words).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "places")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), _text_key().alias("own_key"))
    joined = rows.join(places, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left")
    text = F.col("doc.text")
    return joined.select(
        "doc",
        F.when(F.col("places").isNull(), text).otherwise(_without(text, F.col("places"))).alias("kept_text"),
        F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"),
    )
