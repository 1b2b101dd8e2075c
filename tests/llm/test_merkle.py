from hashlib import sha256

from pyspark.sql import functions as F

from windward.llm.merkle import folded_root, merkle_manifest, proof_digest, record_digest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def grown(nodes):
    """The top node, and the siblings on each node's path to it."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for i in owners[at]:
                    paths[i] += [nodes[j] for j in run if j != at]
        owners = [[i for at in run for i in owners[at]] for run in runs]
        nodes = [digest(*[nodes[at] for at in run]) for run in runs]
    return nodes[0], paths


def manifest_by_hand(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: grown([leaf(*r) for r in groups[n]]) for n in names}
    root, upper = grown([trees[n][0] for n in names])
    return sorted(
        (str(r[0]), leaf(*r), trees[n][0], root, digest(*path, *upper[k]))
        for k, n in enumerate(names) for r, path in zip(groups[n], trees[n][1])
    )


def test_manifest_equals_one_built_by_hand(spark):
    sizes = {"en": 1200, "de": 65, "é": 8, "a": 1, None: 9, "": 2}
    rows = [(at * 7 % 5000, lang, f"Text {at} ü") for lang, n in sizes.items() for at in range(n)]
    rows += [(None, "de", "no id"), (3, "de", None), (4, "de", ""), (5, "de", "twice"), (5, "de", "twice"), (6, "a", "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns(
        {c: F.lit(1) for c in ("tree", "place", "digest", "root", "proof", "block", "rank", "width")}
    )
    other = record_digest(F.col("doc_id"), F.col("lang"), F.upper("text"))
    got = merkle_manifest(docs.repartition(5).withColumn("other", other), FIELDS, keep=["doc_id", "other"]).select(
        "doc.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof"),
        (folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("proven"),
        ((folded_root(F.col("doc.other"), F.col("proof")) == F.col("root")) == (F.col("doc.other") == F.col("leaf"))).alias("caught"),
    ).collect()
    assert all(r.proven and r.caught for r in got)
    assert sorted((str(r[0]), *r[1:5]) for r in got) == manifest_by_hand(rows)


def test_lone_document_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string")
    row = merkle_manifest(docs, FIELDS).first()
    assert row.leaf == row.subroot == row.root == leaf(1, None, "x") and row.proof == []
    assert merkle_manifest(docs.limit(0), FIELDS).count() == 0
