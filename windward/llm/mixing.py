"""Mix sources to target weights by capped water-filling.

Each source gets a share of the total size in proportion to its weight, but at
most ``max_epochs`` times its own size; what the capped sources leave is shared
among the others by weight until no source is above its cap.  Documents are then
drawn whole: every document as often as its source's target holds the source in
full, and a seeded choice of documents once more for the fraction.

Everything runs as grouped sums: documents are combined map-side into a bounded
number of hash buckets per source, so a source that holds a third of all rows
never meets in one task, and only the small per-source plan joins the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.llm.tables import saved
from windward.llm.text import word_count

BUCKETS = 4096


def _bucket(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BUCKETS)).cast("int")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``(source, source_size)`` rows, one per source.

    Sources take the weights in turn, ordered by code point with null last.  In
    order of room per weight the capped sources come first, so the water level is
    the largest of "size still to share / weight still to serve" along that order.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = max_epochs * F.col("source_size")
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    to_share = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    return (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("level", to_share / F.sum("weight").over(onward))
        .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mixture_plan(
    sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """How often each source's documents are taken.

    ``sizes`` has ``source``, ``key`` (what identifies a document) and ``size``.
    Returns per source: ``source_size``, ``target``, ``epochs`` (times that every
    document is taken) and the hash buckets taken once more: those up to ``last_bucket``,
    and ``more_buckets``, later ones that each still fit into what is left.
    """
    filled = sizes.groupBy("source", _bucket(F.col("key"), seed).alias("bucket")).agg(F.sum("size").alias("size"))
    filled = saved(filled, "mixture-buckets")
    targets = source_targets(filled.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("part", F.col("target") - F.col("epochs") * F.col("source_size"))
    of_source = Window.partitionBy("source").orderBy("bucket")
    run = (
        filled.alias("f")
        .join(targets.alias("t"), F.col("f.source").eqNullSafe(F.col("t.source")))
        .select("t.*", "bucket", "size")
        .withColumn("gap", F.col("part") - F.sum("size").over(of_source))
    )
    taken = F.col("gap") >= 0
    cut = run.groupBy("source").agg(
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.first("epochs").alias("epochs"),
        F.coalesce(F.max(F.when(taken, F.col("bucket"))), F.lit(-1)).alias("last_bucket"),
        F.coalesce(F.min(F.when(taken, F.col("gap"))), F.first("part")).alias("left"),
        F.array_sort(F.collect_list(F.when(~taken, F.struct("bucket", "size")))).alias("others"),
    )
    start = F.struct(F.col("left").alias("left"), F.array().cast("array<int>").alias("buckets"))
    fill = lambda acc, b: F.when(
        b["size"] <= acc["left"],
        F.struct((acc["left"] - b["size"]).alias("left"), F.array_append(acc["buckets"], b["bucket"]).alias("buckets")),
    ).otherwise(acc)
    cut = cut.withColumn("filled", F.aggregate("others", start, fill))
    # One bucket more may come nearer to the target than none.
    left, buckets = F.col("filled.left"), F.col("filled.buckets")
    beyond = F.filter("others", lambda b: (b["size"] < 2 * left) & ~F.array_contains(buckets, b["bucket"]))
    nearest = F.array_min(F.transform(beyond, lambda b: F.struct(F.abs(b["size"] - left).alias("miss"), b["bucket"])))
    plan = cut.withColumn("nearest", nearest).select(
        "source", "source_size", "target", "epochs", "last_bucket",
        F.when(F.col("nearest").isNull(), buckets).otherwise(F.array_append(buckets, F.col("nearest.bucket"))).alias("more_buckets"),
    )
    return saved(plan, "mixture-plan")


def repetitions(docs: DataFrame, plan: DataFrame, source: str, key: str, seed: int = 17) -> DataFrame:
    """Pair each row, as struct ``doc``, with its source's plan and ``times``, how often the mix takes it."""
    bucket = _bucket(F.col(f"doc.`{key}`"), seed)
    more = (bucket <= F.col("last_bucket")) | F.array_contains("more_buckets", bucket)
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(plan, F.col(f"doc.`{source}`").eqNullSafe(F.col("source")))
        .select("doc", "source_size", "target", (F.col("epochs") + more.cast("int")).cast("int").alias("times"))
    )


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each repeated as often as the mix takes it.

    Sizes are word counts of ``text``.  A null text counts as empty, a null
    ``source`` is a source of its own, rows with equal ``doc_id`` (null included)
    are taken equally often, and an empty table gives an empty mix.
    """
    sizes = docs.select("source", F.col("doc_id").alias("key"), word_count(F.col("text")).alias("size"))
    drawn = repetitions(docs, mixture_plan(sizes, weights, max_epochs, seed), "source", "doc_id", seed)
    return drawn.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def mixture_report(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken`` (words the mix takes, repeats counted)."""
    sizes = saved(
        docs.select("source", F.col("doc_id").alias("key"), word_count(F.col("text")).alias("size")), "mixture-sizes"
    )
    drawn = repetitions(sizes, mixture_plan(sizes, weights, max_epochs, seed), "source", "key", seed)
    return drawn.select(
        F.col("doc.key").alias("doc_id"), "doc.size", "source_size", "target",
        (F.col("doc.size") * F.col("times")).alias("taken"),
    )
