"""Small corpora made up for the tests: random words, copies, and odd rows."""

import random

from pyspark.sql import functions as F

LETTERS = "abcdefghij"


def text(rng, n_words, per_line=8):
    words = ["".join(rng.choices(LETTERS, k=rng.randint(2, 6))) for _ in range(n_words)]
    return "\n".join(" ".join(words[at : at + per_line]) for at in range(0, n_words, per_line))


def corpus(seed=5):
    """``(doc_id, text)`` rows with whole and near copies, shared passages, and null, empty and blank texts."""
    rng = random.Random(seed)
    texts = [text(rng, rng.randint(30, 300)) for _ in range(30)]
    texts += texts[:5]
    for t in texts[5:12]:  # near copies: two words changed
        words = t.split(" ")
        words[3], words[-2] = "changed", "words"
        texts.append(" ".join(words))
    passage = text(rng, 80)
    texts += [f"{text(rng, 40)}\n{passage}\n{text(rng, 40)}" for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "one two", "Été —  naïve \U0001f600 x" * 3, texts[0].upper(), None]
    return list(enumerate(texts))


def frame(spark, rows):
    """The rows as ``documents``, with further columns whose names operators might use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = {name: F.lit(7) for name in ("rank", "size", "place", "key", "id", "doc", "n", "kept", "target")}
    return docs.withColumns({"lang": F.lit("en"), "source": F.concat(F.lit("s"), F.col("doc_id") % 4), **clashing})
