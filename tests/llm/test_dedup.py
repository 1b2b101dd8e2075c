import random

from windward.llm.components import smallest_reachable
from windward.llm.line_dedup import drop_repeated_lines
from windward.llm.near_duplicates import near_duplicates
from windward.llm.passage_dedup import drop_repeated_passages

from .corpora import corpus, frame, text


def covered(items, width, seen, owner, earlier):
    """Places of ``items`` inside a window that ``seen`` has from an earlier owner."""
    gone = set()
    for at in range(len(items) - width + 1):
        first = seen.setdefault(tuple(items[at : at + width]), (owner, at))
        if earlier(first, (owner, at)):
            gone.update(range(at, at + width))
    return gone


def without(items, gone):
    return [x for at, x in enumerate(items) if at not in gone]


def test_line_runs(spark):
    seen, want = {}, {}
    for doc_id, text in corpus():
        lines = (text or "").split("\n")
        gone = covered(lines, 3, seen, doc_id, lambda a, b: a < b)
        want[doc_id] = (None if text is None else "\n".join(without(lines, gone)), len(gone))
    got = drop_repeated_lines(frame(spark, corpus())).select("doc.doc_id", "kept_text", "n_removed").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want


def test_repeated_rows_count_as_one_document(spark):
    rows = [(1, "a\nb\nc\nd")] * 2 + [(None, "a\nb\nc\nd")]
    got = drop_repeated_lines(frame(spark, rows)).select("doc.doc_id", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a\nb\nc\nd"), (1, "a\nb\nc\nd"), (None, "")]


def test_few_lines_with_many_words_count(spark):
    long = "one line of many words"
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd\nx y z\nu v"), (3, f"{long}"), (4, "x y z\nu v\ne\nx y z\na")]
    got = drop_repeated_lines(frame(spark, rows)).select("doc.doc_id", "kept_text", "n_removed").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {
        1: (rows[0][1], 0), 2: ("c\nd\nx y z\nu v", 1), 3: ("", 1), 4: ("e\nx y z\na", 2)
    }


def test_passages(spark):
    seen, want = {}, {}
    for doc_id, text in corpus():
        words = (text or "").encode().split()
        gone = covered(words, 50, seen, doc_id, lambda a, b: a[0] < b[0])
        want[doc_id] = (b" ".join(without(words, gone)).decode(), len(words), len(gone))
    got = drop_repeated_passages(frame(spark, corpus()))
    assert {r[0]: tuple(r[1:]) for r in got.select("doc.doc_id", "kept_text", "n_words", "n_removed").collect()} == want


def shingles(text, width):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = (text or "").encode().translate(lower).split()
    return {tuple(words[at : at + width]) for at in range(max(len(words) - width + 1, min(len(words), 1)))}


def test_near_duplicates(spark):
    sets = {doc_id: shingles(text, 3) for doc_id, text in corpus()}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    want[a] = min(want[a], want[b])
    got = near_duplicates(frame(spark, corpus()), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_copies_that_are_close_only_to_their_original(spark):
    # Made-up copies of one made-up text, each with other words changed; the original's id is in the middle.
    rng = random.Random(8)
    original, rows = text(rng, 310).split(), []
    for doc_id in range(400):
        words = list(original)
        for at in rng.sample(range(5, 305, 4), 0 if doc_id == 200 else 6):
            words[at] = f"new{doc_id}"
        rows.append((doc_id, " ".join(words)))
    sets = [shingles(content, 3) for _, content in rows]
    near = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    assert all(near(200, b) for b in range(400)) and sum(near(7, b) for b in range(400)) < 20
    got = near_duplicates(frame(spark, rows), width=3, percent=85).collect()
    assert {r.component_id for r in got} == {0}


def test_empty_tables(spark):
    empty = frame(spark, []).limit(0)
    assert near_duplicates(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    assert drop_repeated_passages(empty).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 700).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 901L"))
    roots = {r.id: r.root for r in smallest_reachable(links).collect()}
    assert all(roots[i] == 1 for i in range(2, 701)) and roots[901] == 900
