"""Quality rules combined by weak supervision.

Rules vote "good" or "poor" or abstain.  No vote decides alone: expectation
maximisation over all documents estimates how accurate each rule is, and a document's posterior probability of being good replaces
"every rule must pass".

All counting is in native expressions over whole texts.  Documents with the same
votes are alike to the model, so it is fitted on the count of each combination of
votes, a table whose size depends on the number of rules alone.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.tables import saved
from windward.llm.text import SEPARATORS, words

GOOD, POOR, ABSTAIN = 1, -1, 0
VOTES = (POOR, ABSTAIN, GOOD)
#: A rule is assumed to call at most this share of good texts poor.
FALSE_ALARMS = 0.005

#: Per rule: its measure as SQL, up to which value it votes "good", and from which it votes "poor".
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.02, 0.10),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.05, 0.20),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.05, 0.30),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.10, 0.40),
    "exclamations": ("n_exclamations / greatest(n_words, 1)", 0.05, 0.30),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6)", 2.5, 6.0),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(tokens: Column, width: int = 5) -> Column:
    """Number of words in ``width``-word windows that the array holds twice or more.

    Windows are compared by 64-bit hash.  Most texts repeat none, which a set of
    the hashes tells at once.  Else the windows are sorted with their places, those
    equal to a neighbour are kept, and the words from their places on are counted.
    """

    def repeated(placed: Column) -> Column:
        same = lambda x, i: x["h"].eqNullSafe(F.get(placed, i - 1)["h"]) | x["h"].eqNullSafe(F.get(placed, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(placed, same), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.get(places, i + 1) - at, F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
        lambda i: F.xxhash64(*[F.element_at(tokens, i + k) for k in range(width)]),
    )
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        _with(placed(h), lambda p: _with(repeated(p), covered))
    )
    return F.when(F.size(tokens) <= width, F.lit(0)).otherwise(_with(windows, count)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document from its whole text; a null text counts as empty."""
    text, trimmed = F.col("text"), lambda line: F.trim(line, F.lit(SEPARATORS))
    removed = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    parts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", "text", words(text).alias("tokens"),
        F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "").alias("lines"),
    )
    return parts.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        removed("[#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        removed("\\p{Lu}+").alias("n_capitals"),
        removed("!+").alias("n_exclamations"),
    )


def vote(rule: str) -> Column:
    """The vote of one rule: 1 good, -1 poor, 0 abstains."""
    sql, good, poor = RULES[rule]
    measure = F.expr(sql)
    return F.when(measure <= good, GOOD).when(measure >= poor, POOR).otherwise(ABSTAIN)


def fit_votes(counts: dict[tuple[int, ...], int], n_rules: int, rounds: int = 200) -> list[list[list[float]]]:
    """Expectation maximisation over vote combinations and their counts.

    Texts are poor in different ways, and one fault seldom comes with another.  So
    there is a kind of good texts and, per rule, a kind of poor texts that it should
    see; within a kind, rules vote independently.  The start is "good unless a rule
    says poor".  Returns, for each poor kind, terms whose sum is its log odds against
    good texts: the first always counts, and each rule adds the one for its vote, which
    is zero where it abstains.
    """
    belongs = {}
    for votes in counts:
        accused = [float(v == POOR) for v in votes]
        total = sum(accused)
        belongs[votes] = [0.01, *[0.99 * a / total for a in accused]] if total else [0.99, *[0.01 / n_rules] * n_rules]
    for _ in range(rounds):
        sizes = [1 + sum(n * belongs[v][k] for v, n in counts.items()) for k in range(n_rules + 1)]
        voted = lambda k, r, vote: 1 / 3 + sum(n * belongs[v][k] for v, n in counts.items() if v[r] == vote)
        shares = [[[log(voted(k, r, x) / sizes[k]) for x in VOTES] for r in range(n_rules)] for k in range(n_rules + 1)]
        for of_rule in shares[0]:
            of_rule[0] = min(of_rule[0], log(FALSE_ALARMS))
        terms = [
            [
                [log(sizes[k] / sizes[0])],
                *[[a - b if x else 0.0 for a, b, x in zip(shares[k][r], shares[0][r], VOTES)] for r in range(n_rules)],
            ]
            for k in range(1, n_rules + 1)
        ]
        moved = 0.0
        for votes in counts:
            odds = [exp(min(t[0][0] + sum(t[r + 1][VOTES.index(v)] for r, v in enumerate(votes)), 500)) for t in terms]
            now = [x / (1 + sum(odds)) for x in (1.0, *odds)]
            moved = max(moved, abs(now[0] - belongs[votes][0]))
            belongs[votes] = now
        if moved < 1e-6:
            break
    return terms


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per document: its measures, ``base_failed``, ``good`` (posterior probability) and ``kept``.

    A text of fewer than 10 words, or with over a fifth of them in repeated
    five-word windows, fails outright; else it is kept from probability ``least``.
    Null and empty texts fail.  Rows that repeat are judged alike, an empty table
    gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    measured = saved(measures(docs), "quality-measures")
    names = list(RULES)
    voted = measured.select("*", *[vote(r).alias(f"vote_{r}") for r in names])
    combinations = voted.groupBy(*[f"vote_{r}" for r in names]).count().collect()  # at most 3 ** rules rows
    terms = fit_votes({tuple(row[:-1]): row["count"] for row in combinations}, len(names))
    term = lambda rule, values: F.element_at(F.array(*map(F.lit, values)), F.col(f"vote_{rule}") + 2)
    odds = [F.exp(sum((term(r, x) for r, x in zip(names, of_rule)), F.lit(start[0]))) for start, *of_rule in terms]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("good", 1 / sum(odds, F.lit(1.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least))
    )
