"""Quality classifier: a Kneser-Ney language model of trusted text.

The model predicts each byte of a text from the four before it, so letters of every
script count as they are.  All n-grams of trusted text are counted and smoothed with
joins, and their number grows with the corpus.

An n-gram is a number: its bytes, the last one lowest.  So the n-gram without its first
byte, and the context that comes before its last one, are plain arithmetic on the key.

The most common n-grams, at most ``COMMON`` of them, travel to every task, which scores
whole texts with them.  What a text has beyond these leaves as counted n-grams and is
scored by joins against the whole model.  That keeps common keys out of every join, and
the split between the two ways does not change a result.

A text's perplexity is compared with that of trusted texts in its own language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from windward.llm.tables import saved
from windward.llm.words import slices, string_bytes

ORDER = 5
#: Most n-grams that are sent to every task: 12 MB.
COMMON = 1 << 20
#: Texts count as if they had this many more bytes of the usual perplexity.
STEADY = 200
#: A text is preceded by spaces, so its first bytes are predicted too.
_SPACES = int.from_bytes(b" " * ORDER, "big")
_SLOT_BITS = 22


def ngram_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, and every text's first index."""
    data, offsets = string_bytes(column)
    codes = data.astype(np.int64)
    for back in range(1, ORDER):
        codes[back:] |= data[:-back].astype(np.int64) << (8 * back)
    for place in range(ORDER - 1):  # these reach back beyond their text
        at, own = offsets[:-1][np.diff(offsets) > place] + place, (1 << 8 * (place + 1)) - 1
        codes[at] = codes[at] & own | _SPACES & ~own
    return codes, offsets


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``(code, n)``: how often each n-gram occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches, "text"):
            new, n = np.unique(ngram_codes(batch.column("text"))[0], return_counts=True)
            codes, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(codes)).astype(np.int64)
            if len(codes) > 2 * COMMON:  # bounds the memory of a task
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])
                codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _last(size: int) -> Column:
    return F.col("code").bitwiseAND(F.lit((1 << 8 * size) - 1).cast("long"))


def _discounts(levels: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count: one amount per size for n-grams seen once, twice, and more often."""
    seen = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    amounts = [[0.0] * 3 for _ in range(ORDER)]
    for size, *n in levels.groupBy("size").agg(*seen).collect():  # one row per size
        share = n[0] / max(n[0] + 2 * n[1], 1)
        amounts[size - 1] = [
            min(max(k - (k + 1) * share * n[k] / max(n[k - 1], 1), 0.1), k - 0.1) for k in (1, 2, 3)
        ]
    table = F.array(*[F.array(*map(F.lit, row)) for row in amounts])
    return F.get(F.get(table, F.col("size") - 1), F.least("n", F.lit(3)).cast("int") - 1)


class KneserNey:
    """Interpolated modified Kneser-Ney over counted n-grams.

    Each size discounts its counts and gives the freed mass to the next shorter n-gram,
    whose count is the number of different bytes seen before it.  ``chances`` holds the
    probability of every n-gram's last byte by size, ``freed`` the mass that each context
    leaves to shorter ones.
    """

    def __init__(self, counts: DataFrame):
        level = counts.select(F.lit(ORDER).alias("size"), "code", "n")
        levels = level
        for size in range(ORDER - 1, 0, -1):
            level = level.groupBy(F.lit(size).alias("size"), _last(size).alias("code")).agg(F.count("*").alias("n"))
            levels = levels.union(level)
        levels = saved(levels, "ngram-levels")
        levels = levels.select("*", F.shiftright("code", 8).alias("context"), _discounts(levels).alias("off"))
        totals = levels.groupBy("size", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("off"))
        self.freed = saved(totals.select("size", "context", "total", (F.col("off") / F.col("total")).alias("freed")), "ngram-contexts")
        own = (F.col("n") - F.col("off")) / F.col("total")
        shares = levels.join(self.freed, ["size", "context"]).select("size", "code", "freed", own.alias("own"))
        shares, self.chances = saved(shares, "ngram-shares"), {}
        for size in range(1, ORDER + 1):
            level, shorter = shares.where(F.col("size") == size), F.lit(1 / 256)
            if size > 1:
                below = self.chances[size - 1].select(F.col("code").alias("end"), F.col("chance").alias("shorter"))
                level, shorter = level.join(below, _last(size - 1) == F.col("end")), F.col("shorter")
            chance = F.col("own") + F.col("freed") * shorter
            self.chances[size] = saved(level.select("code", chance.alias("chance")), "ngram-chances")

    def surprise(self, ngrams: DataFrame) -> DataFrame:
        """``(code, surprise)``: the negative log probability of any distinct n-grams, seen before or not."""
        found = ngrams.select("code", F.lit(1.0).alias("left"), F.lit(None).cast("double").alias("chance"))
        for size in range(ORDER, 0, -1):
            known = self.chances[size].select(F.col("code").alias("end"), F.col("chance").alias("own"))
            freed = self.freed.where(F.col("size") == size).select("context", "freed")
            found = found.join(known, _last(size) == F.col("end"), "left")
            found = found.join(freed, F.shiftright(_last(size), 8) == F.col("context"), "left").select(
                "code",
                (F.col("left") * F.coalesce("freed", F.lit(1.0))).alias("left"),
                F.coalesce("chance", F.col("left") * F.col("own")).alias("chance"),
            )
        return found.select("code", (-F.log(F.coalesce("chance", F.col("left") / 256))).alias("surprise"))


def common_ngrams(counts: DataFrame, model: KneserNey, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Codes and surprise of the most frequent n-grams, ``most`` of them or fewer, rarest first."""
    band = F.floor(F.log2("n") * 16)
    least, total = math.inf, 0
    for value, n in sorted(counts.groupBy(band).count().collect(), reverse=True):  # at most 16 bands per power of two
        total += n
        if total > most:
            break
        least = value
    chosen = counts.where(band >= F.lit(float(least))).join(model.chances[ORDER], "code")
    rows = chosen.select("code", "n", (-F.log("chance")).alias("surprise")).toArrow()
    order = np.argsort(rows["n"].to_numpy(), kind="stable")
    return rows["code"].to_numpy()[order], rows["surprise"].to_numpy()[order].astype(np.float32)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


def _text_key() -> Column:
    """Tells apart rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def score_texts(docs: DataFrame, model: KneserNey, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(doc_id, text_key, lang, n_bytes, surprise)`` of every different text, with its summed negative log probability."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, values = shared.value
        keys, table = np.full(1 << _SLOT_BITS, -1, np.int64), np.zeros(1 << _SLOT_BITS, np.float32)
        slots = _slots(codes)
        keys[slots] = codes  # of two in one slot, the more frequent one stays; the other is searched for
        held = keys[slots] == codes
        table[slots[held]] = values[held]
        order = np.flatnonzero(~held)[np.argsort(codes[~held])]
        spare, spare_values = np.append(codes[order], np.iinfo(np.int64).max), np.append(values[order], np.float32(0))
        for batch in slices(batches, "text", 1 << 20):
            found, first = ngram_codes(batch.column("text"))
            slots = _slots(found)
            known = keys[slots] == found
            each = np.where(known, table[slots], np.float32(0))
            others = np.flatnonzero(~known)
            at = np.searchsorted(spare, found[others])
            held = spare[at] == found[others]
            each[others[held]] = spare_values[at[held]]
            others = others[~held]
            total = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
            row = np.searchsorted(first, others, "right") - 1
            missed, times = np.unique(row << (8 * ORDER) | found[others], return_counts=True)
            ends = pa.array(np.searchsorted(missed >> (8 * ORDER), np.arange(batch.num_rows + 1)).astype(np.int32))
            missed = missed & ((1 << 8 * ORDER) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "text_key", "lang")),
                    pa.array(np.diff(first)), pa.array(np.diff(total[first])),
                    pa.ListArray.from_arrays(ends, pa.array(missed)), pa.ListArray.from_arrays(ends, pa.array(times)),
                ],
                names=["doc_id", "text_key", "lang", "n_bytes", "surprise", "missed", "times"],
            )

    rows = docs.select("doc_id", _text_key().alias("text_key"), F.col("lang").cast("string").alias("lang"), "text")
    schema = rows.drop("text").schema.add("n_bytes", "long").add("surprise", "double")
    schema = schema.add("missed", ArrayType(LongType())).add("times", ArrayType(LongType()))
    scores = saved(rows.mapInArrow(score, schema), "text-scores").dropDuplicates(["doc_id", "text_key"])
    rare = scores.select("doc_id", "text_key", F.explode(F.arrays_zip("missed", "times")).alias("of"))
    rare = rare.select("doc_id", "text_key", F.col("of.missed").alias("code"), "of.times")
    rare = rare.join(model.surprise(rare.select("code").distinct()), "code")
    rare = rare.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.sum(F.col("times") * F.col("surprise")).alias("more")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    total = (F.col("surprise") + F.coalesce("more", F.lit(0.0))).alias("surprise")
    return saved(scores.join(rare, same, "left").select("doc_id", "text_key", "lang", "n_bytes", total), "surprise")


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999, slack: float = 1.1) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``perplexity``, its language's ``limit`` and ``kept``.

    ``trusted`` holds the ``doc_id`` of trusted documents.  A quarter of them is held out
    from the model.  The limit of a language is the given quantile of their perplexities,
    times ``slack``; a language without any takes that of all held-out texts together.
    Short texts are drawn towards the usual perplexity, so that chance does not reject
    them; null and empty texts sit exactly there and are kept.  Very long texts are
    scored whole.  Repeated rows get the same result.  An empty table gives an empty
    result.  Without any trusted text, everything is kept and has no perplexity.
    """
    trusted = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    # The ids grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(trusted.where(~held_out).hint("merge"), "doc_id", "left_semi")
    counts = saved(ngram_counts(texts), "ngram-counts")
    rows = docs.select(F.struct("*").alias("doc"))
    if counts.isEmpty():
        unknown = F.lit(None).cast("double")
        return rows.select("doc", unknown.alias("perplexity"), unknown.alias("limit"), F.lit(True).alias("kept"))
    model = KneserNey(counts)
    scores = score_texts(docs, model, common_ngrams(counts, model))
    known = saved(scores.join(trusted.where(held_out), "doc_id", "left_semi"), "trusted-scores")
    usual = known.agg(F.sum("surprise") / F.nullif(F.sum("n_bytes"), F.lit(0))).first()[0] or 0.0
    steady = F.exp((F.col("surprise") + STEADY * usual) / (F.col("n_bytes") + STEADY))
    limit = slack * F.percentile_approx(steady, quantile, 10_000)
    overall = known.agg(limit).first()[0]
    limits = known.groupBy(F.col("lang").alias("limit_lang")).agg(limit.alias("limit"))
    judged = scores.join(saved(limits, "language-limits"), F.col("lang").eqNullSafe(F.col("limit_lang")), "left").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), steady.alias("perplexity"),
        F.coalesce("limit", F.lit(overall).cast("double")).alias("limit"),
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), _text_key().alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key"))
    return rows.join(judged, same, "left").select(
        "doc", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept")
    )
