import math
import os
import re

import pytest
from pyspark.sql import functions as F

from windward.operators.graph import connected_components
from windward.functions.geo import EARTH_RADIUS_NM
from windward.operators.identity import boat_identities
from windward.operators.proximity import in_blocks, proximity_groups
from windward.schemas import SILVER_SCHEMA


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)


def order(v):
    return tuple((x is not None, x or "") for x in v)


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_NM * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_identity_matches_brute_force(spark, request, which):
    silver = spark.read.parquet(os.path.join(request.getfixturevalue(which), "silver_reports.parquet"))
    variants = {tuple(r) for r in silver.select("nation", "sail", "sailor").collect()}
    uf = UnionFind()
    by_key = {}
    for v in variants:
        uf.find(v)
        sk = re.sub(r"[^A-Z0-9]", "", (v[1] or "").upper())
        nk = re.sub(r"\s+", " ", (v[2] or "").lower()).strip(" ")
        for k in ([("s", sk)] if sk else []) + ([("n", nk)] if nk else []):
            if k in by_key:
                uf.union(v, by_key[k])
            by_key[k] = v
    groups = {}
    for v in variants:
        groups.setdefault(uf.find(v), []).append(v)
    want = set()
    for members in groups.values():
        first = min(members, key=order)
        for v in members:
            want.add(v + first + (len(members),))
    got = {tuple(r) for r in boat_identities(silver).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_proximity_matches_brute_force(spark, request, which):
    silver = spark.read.parquet(os.path.join(request.getfixturevalue(which), "silver_reports.parquet"))
    best = {}
    for r in silver.collect():
        if math.isnan(r["latitude"]) or math.isnan(r["longitude"]):
            continue
        series = r["file_name"].split("_leaderboard_")[0]
        boat = (series, r["nation"], r["sail"], r["sailor"])
        valid = r["dtf"] is not None and not math.isnan(r["dtf"])
        key = (not valid, r["dtf"] if valid else 0.0, r["latitude"])
        k = (r["file_name"], boat)
        if k not in best or key < best[k][0]:
            best[k] = (key, (r["latitude"], r["longitude"]))
    per_file = {}
    for (f, boat), (_, pos) in best.items():
        per_file.setdefault(f, []).append((boat, pos))
    want = set()
    for f, boats in per_file.items():
        uf = UnionFind()
        for i, (b, p) in enumerate(boats):
            uf.find(b)
            for b2, p2 in boats[:i]:
                if haversine(p, p2) <= 10.0:
                    uf.union(b, b2)
        groups = {}
        for b, _ in boats:
            groups.setdefault(uf.find(b), []).append(b)
        for members in groups.values():
            first = min(members, key=lambda b: order(b[1:]))
            for b in members:
                want.add(b + (f, first[2], first[3], len(members)))
    got = {tuple(r) for r in proximity_groups(silver).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    nodes = spark.range(0, 400)
    edges = spark.range(0, 399).selectExpr("id AS src", "id + 1 AS dst")
    assert [r[0] for r in connected_components(nodes, edges).select("component").distinct().collect()] == [0]


def test_dense_fleet_is_one_group(spark):
    # A made-up start line: 6,000 boats within some 40 miles, and one boat alone.
    boats = spark.range(6000).selectExpr(
        "CAST(id AS string) AS sailor", "id % 100 / 150D AS latitude", "id DIV 100 / 90D AS longitude"
    )
    boats = boats.union(spark.sql("SELECT 'alone', 5D, 5D"))
    given = {"file_name": F.lit("R-D_leaderboard_20251102_100000.csv"), "sailor": F.col("sailor")}
    given |= {c: F.col(c).cast("float") for c in ("latitude", "longitude")}
    silver = boats.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA])
    sizes = proximity_groups(silver).groupBy("group_size").count().collect()
    assert {tuple(r) for r in sizes} == {(6000, 6000), (1, 1)}


def test_cubes_look_into_few_blocks(spark):
    cubes = spark.range(-20, 20).selectExpr("id AS cx", "id AS cy", "id AS cz")
    assert in_blocks(cubes, "c").count() == 40
    around = in_blocks(cubes, "c", 2)
    assert around.groupBy("cx").count().agg(F.max("count")).first()[0] == 8
    assert around.count() == 20 * 8 + 20  # half of the cubes lie within two of a block's edge
    near = around.where("floor((cx + 2) / 8) = block_x AND floor((cy - 1) / 8) = block_y AND floor(cz / 8) = block_z")
    assert near.count() == 40  # whatever the direction, the block of a nearby cube is among them
