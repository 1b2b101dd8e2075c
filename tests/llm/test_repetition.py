import random

import numpy as np

from windward.llm.repetition import collapse_repetition, repeated_runs

from .corpora import corpus, frame


def runs_by_hand(words):
    """All runs, by trying every period at every place."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)  # the smallest period comes first
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """A made-up text of few different words, with parts that repeat."""
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 25))]
        words += (part * rng.choice([1, 1, 2, 4, 5, 9]))[: rng.randint(1, 200)]
    return words


def test_runs_equal_every_period_tried():
    rng = random.Random(4)
    for _ in range(60):
        texts = [made_up(rng) for _ in range(20)]
        hashes = np.array([hash(w) & (1 << 63) - 1 for t in texts for w in t], np.uint64)
        first = np.cumsum([0, *map(len, texts)])
        assert repeated_runs(hashes, first) == [runs_by_hand(t) for t in texts]


def test_texts_are_shortened_to_one_turn(spark):
    rng = random.Random(9)
    long = [f"w{i % 3001}" for i in range(14_000)]
    rows = corpus() + [(100 + i, " ".join(made_up(rng))) for i in range(40)] + [(200, " ".join(long)), (None, "x " * 9)]
    got = collapse_repetition(frame(spark, rows)).select("doc.doc_id", "runs", "kept_text").collect()
    want = {}
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 14_000, 3001)] if doc_id == 200 else runs_by_hand(words)
        want[doc_id] = (runs, collapsed(words, runs))
    assert {r[0]: ([tuple(x) for x in r[1]], r[2]) for r in got} == want


def test_empty_table(spark):
    assert collapse_repetition(frame(spark, []).limit(0)).count() == 0
