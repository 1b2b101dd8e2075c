"""Repairs and comparisons of silver on small hand-worked histories."""

from tests.silver_builders import silver
from windward.operators import maintenance


def test_upsert_replaces_whole_snapshots(spark):
    target = silver(spark, ("10", "Ana", {}), ("10", "Bo", {}), ("14", "Ana", {}))
    batch = silver(spark, ("10", "Ana", {"dtf": 5.0}), ("18", "Cy", {}))
    once = maintenance.upsert_silver(target, batch)
    want = [("10", "Ana", 5.0), ("14", "Ana", None), ("18", "Cy", None)]
    for merged in (once, maintenance.upsert_silver(once, batch)):
        assert sorted((r["file_ts"][9:11], r["sailor"], r["dtf"]) for r in merged.collect()) == want


def test_snapshots_come_whole_from_the_newest_layer(spark):
    new = silver(spark, ("10", "Ana", {"dtf": 1.0}), ("10", "Ana", {"dtf": 1.0}))
    old = silver(spark, ("10", "Ana", {"dtf": 2.0}), ("10", "Bo", {}), ("14", "Bo", {"latitude": float("nan")}))
    got = maintenance.newest_layers([("new", new), ("old", old.unionByName(old))]).collect()
    assert sorted((r["file_ts"][9:11], r["sailor"], r["layer"]) for r in got) == [("10", "Ana", "new"), ("14", "Bo", "old")]


def test_corrections_name_the_changed_fields(spark):
    nan = float("nan")
    old = silver(
        spark,
        ("10", "Ana", {"rank": "1.0", "latitude": 1.00001}),
        ("10", "Bo", {"dtf": 5.0, "dtl": None}),
        ("10", "Cy", {}),
        ("10", "Di", {"latitude": nan, "heading_24h": 9}),
        ("14", "Ana", {}),
    )
    new = silver(
        spark,
        ("10", "Ana", {"rank": "1", "latitude": 1.00002}),
        ("10", "Bo", {"dtf": 6.0, "dtl": 1.0}),
        ("10", "Di", {"latitude": nan, "heading_24h": 9}),
        ("10", "Eve", {}),
        ("18", "Ana", {}),
    )
    want = [("Bo", "changed", ["dtf", "dtl"]), ("Cy", "removed", []), ("Eve", "added", [])]
    for a, b in ((old, new), (old.unionByName(old), new.unionByName(new))):
        got = maintenance.snapshot_corrections(a, b).collect()
        assert sorted((r["sailor"], r["change"], r["fields"]) for r in got) == want
