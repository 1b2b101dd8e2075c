import time

import numpy as np
import pytest

from windward.llm.html_text import extract_text, visible_text
from windward.llm.mixing import mix_documents, mixture_report, source_targets
from windward.llm.vector_search import nearest_vectors, search_shard, leaf_order

from .corpora import corpus, frame


def test_targets_fill_up_to_the_caps(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 10), ("c", 10), ("d", 370), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sources).collect()}
    # Weights 1, 2, 3, 1, 2: a, b and c stop at three times their size, the empty source at 0.
    assert got == {"a": 30, "b": 30, "c": 30, "d": 310, None: 0}


def test_mix_comes_near_its_targets(spark):
    docs = frame(spark, corpus())
    rows = mixture_report(docs).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in corpus()]
    assert all(r.taken <= 3 * r["size"] for r in rows)
    for target in {(r.source_size, r.target) for r in rows}:
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == target)
        assert abs(taken - target[1]) <= 60
    times = {r.doc_id: r.taken // r["size"] for r in rows if r["size"]}
    mixed = [r.doc_id for r in mix_documents(docs).collect()]
    assert all(mixed.count(i) == n for i, n in times.items())


def test_mix_goes_on_past_documents_that_do_not_fit(spark):
    rows = [(0, "w " * 5000, "a")] + [(i, "w " * 40, "a" if i <= 125 else "b") for i in range(1, 201)]
    rows = mixture_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.target for r in rows} == {13_000 / 3, 26_000 / 3}
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 40


def test_large_components_are_scored_exactly(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 6)).round(3) * np.where(np.arange(300) % 3, 1.0, 1e6)[:, None]
    rows = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(vectors)], "id long, vector array<double>")
    whole = np.floor(64 * vectors).astype(np.int64)
    for r in nearest_vectors(rows, rows.where("id % 20 = 0"), k=1).collect():
        scores = np.where(np.arange(300) == r.query_id, -(1 << 62), whole @ whole[r.query_id])
        assert (r.vec_id, r.score) == (scores.argmax(), scores.max())


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.normal(size=(400, 8)).round(1)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [9.0] * 8)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "id long, vector array<double>")
    got = {}
    for r in nearest_vectors(rows, rows.where("id % 20 = 0"), k=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(64 * np.array(vectors)).astype(int)
    assert sorted(got) == list(range(0, 400, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [found[k] for k in range(1, 6)] == [(i, scores[i]) for i in best]


def test_known_bound_loses_nothing():
    rng = np.random.default_rng(3)
    vectors = np.floor(64 * rng.normal(size=(1000, 4)))
    order = leaf_order(vectors)
    query, least = vectors[:3], np.sort(vectors[:3] @ vectors.T, axis=1)[:, -4].astype(int)
    scores, _ = search_shard(query, np.array([-1, -2, -3]), least, order, vectors[order], 4)
    assert (scores == -np.sort(-(query @ vectors.T), axis=1)[:, :4]).all()


def test_visible_text():
    page = (
        "<head><title>no</title></head><h1>A &amp; B</h1><p>one<b>two</b>\n three<p>four<br>five<ul><li>x<li>y<ol><li>z"
        "</ol></ul><div hidden>no</div><p style='display:none'>no</p><table><tr><th>name<th>n<tr><td>longer one<td>1"
        "</table><script>if (a<b) '</p>'</script><pre>a  b</pre>1 < 2 <!-- no"
    )
    assert visible_text(page) == (
        "A & B\n\nonetwo three\n\nfour\nfive\n\n- x\n- y\n  1. z\n\nname        n\nlonger one  1\n\na  b\n\n1 < 2"
    )
    assert visible_text(None) is None and visible_text("") == "" and visible_text("<td>a</table></ul>b") is not None


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "a"), (2, None)]


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<p>a <svg><title>t</title><desc>d</desc><text>label</text></svg> <math><mi>x</mi></math>", "a label x"),
        ('<div style="visibility:hidden">no <b style="visibility: visible">yes</b> no</div>', "yes"),
        ('<div style="display:none">no <b style="visibility:visible">no</b></div>yes', "yes"),
        ("<dialog>closed</dialog><dialog open>open</dialog>", "open"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab     c\nd   e  f"),
        ('<p class="x>one</p><p>two</p>', "one\n\ntwo"),
        ("", ""),
    ],
)
def test_what_browsers_show(html, want):
    assert visible_text(html) == want


def test_time_grows_with_the_length_of_a_page():
    start = time.monotonic()
    for unclosed in ("<span>x</b>", "<div><span></p>x", "<b><table><i></b>x"):
        assert visible_text("<b>" + unclosed * 100_000).count("x") == 100_000
    assert time.monotonic() - start < 60
