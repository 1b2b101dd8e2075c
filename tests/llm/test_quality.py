import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from windward.llm.language_model import ORDER, KneserNey, classify_quality, common_ngrams, ngram_counts, score_texts
from windward.llm.quality_rules import judge_quality

from .corpora import corpus, frame, text


def test_measures(spark):
    got = {r.doc_id: r for r in judge_quality(frame(spark, [*corpus(), (99, "a b c d e a b c d e f # |\nx y\nx y")])).collect()}
    for doc_id, content in corpus():
        words = (content or "").encode().split()
        assert got[doc_id].n_words == len(words)
        assert got[doc_id].word_chars == sum(len(w.decode()) for w in words)
    odd = got[99]
    assert (odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words, odd.base_failed) == (2, 1, 10, True)


def test_rules_find_texts_with_faults(spark):
    rng = random.Random(3)
    clean = [(i, text(rng, 80)) for i in range(150)]
    faulty = [(i, text(rng, 80).replace(" ", "$$ ")) for i in range(200, 215)]
    got = {r.doc_id: r.kept for r in judge_quality(frame(spark, clean + faulty)).collect()}
    assert all(got[i] for i, _ in clean) and not any(got[i] for i, _ in faulty)


def test_language_model_rejects_unlike_text(spark):
    rng = random.Random(4)
    clean = [(i, text(rng, 120)) for i in range(200)]
    unlike = [(i, "#%! XQ 77 zz!! " * 40) for i in range(300, 310)]
    docs = frame(spark, [*clean, *unlike, (400, None), (401, "")])
    trusted = docs.where("doc_id < 150").select("doc_id")  # the other clean texts are held out
    got = {r[0]: r[1] for r in classify_quality(docs, trusted).select("doc.doc_id", "kept").collect()}
    assert sum(got[i] for i in range(150, 200)) >= 48
    assert not any(got[i] for i, _ in unlike) and got[400] and got[401]


def test_without_trusted_text_everything_is_kept(spark):
    docs = frame(spark, corpus())
    got = classify_quality(docs, docs.where(F.lit(False)))
    assert got.where("kept").count() == len(corpus())


def _plain_kneser_ney(texts):
    """Probability of the last byte of any n-gram, by the textbook's recursion over dictionaries."""
    levels = {ORDER: Counter()}
    for t in texts:
        data = b" " * (ORDER - 1) + t.encode()
        levels[ORDER].update(data[i : i + ORDER] for i in range(len(data) - ORDER + 1))
    for size in range(ORDER - 1, 0, -1):
        levels[size] = Counter(gram[1:] for gram in levels[size + 1])
    off, total, freed = {}, Counter(), Counter()
    for size, grams in levels.items():
        n = Counter(grams.values())
        y = n[1] / max(n[1] + 2 * n[2], 1)
        off[size] = [min(max(k - (k + 1) * y * n[k + 1] / max(n[k], 1), 0.1), k - 0.1) for k in (1, 2, 3)]
        for gram, seen in grams.items():
            total[gram[:-1]] += seen
            freed[gram[:-1]] += off[size][min(seen, 3) - 1]

    def chance(gram):
        if not gram:
            return 1 / 256
        if not total[gram[:-1]]:
            return chance(gram[1:])
        seen = levels[len(gram)][gram]
        own = seen - off[len(gram)][min(seen, 3) - 1] if seen else 0
        return (own + freed[gram[:-1]] * chance(gram[1:])) / total[gram[:-1]]

    return chance


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(6)
    trusted = [text(rng, 60) for _ in range(20)] + ["Été naïf", "", "x"]
    others = [text(rng, 30).upper(), "новый текст", "\U0001f600", "a", "", None, trusted[0], "abc " * 3000]
    chance = _plain_kneser_ney(trusted)
    assert sum(chance(b"ab c" + bytes([b])) for b in range(256)) == pytest.approx(1)
    counts = ngram_counts(frame(spark, list(enumerate(trusted)))).persist()
    model = KneserNey(counts)
    for most in (1 << 20, 100, 0):  # the split between common and rare n-grams changes nothing
        scores = score_texts(frame(spark, list(enumerate(others))), model, common_ngrams(counts, model, most))
        got = {r.doc_id: r for r in scores.collect()}
        for i, t in enumerate(others):
            data = b" " * (ORDER - 1) + (t or "").encode()
            want = -sum(math.log(chance(data[j : j + ORDER])) for j in range(len(data) - ORDER + 1))
            assert got[i].n_bytes == len(data) - ORDER + 1
            assert got[i].surprise == pytest.approx(want, rel=1e-5)


def test_empty_table_and_repeated_rows(spark):
    docs = frame(spark, [(1, "a b c"), (1, "a b c"), (1, "other"), (None, "a b"), (None, None)] + corpus()[10:20])
    assert classify_quality(docs.limit(0), docs).count() == 0
    assert classify_quality(docs, docs).count() == 15
