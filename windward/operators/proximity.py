"""Boats sailing together: per snapshot, chains of boats within a distance.

Positions become points on the unit sphere and are hashed into cubes
whose diagonal equals the chord of the link distance, so two boats in the
same cube are always linked: cube members are joined to the cube, not to
each other.  Cubes are found near each other through blocks of 8 x 8 x 8 of
them: a cube lies in one block and looks into the few that its surroundings
touch.  Nearby cubes are compared by their outermost boats first, which
links most cubes of a dense fleet.  Only for cubes still apart that hold
further boats are these compared, and of those only the ones within reach of
the other cube's bounding box.  Components over cubes then give the groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.functions.geo import EARTH_RADIUS_NM, great_circle_nm
from windward.operators.graph import connected_components
from windward.operators.silver_view import BOAT, boat_order_key, is_valid, silver_rows
from windward.sources.tables import stored

CUBE = ["file_name", "cx", "cy", "cz"]
_BLOCK = 8  # cubes along a block's side
_REACH = 2  # boats of linked cubes are at most so many cubes apart on each axis


def snapshot_points(silver: DataFrame) -> DataFrame:
    """One position per boat and file: smallest valid DTF, then latitude."""
    rows = silver_rows(silver, dedupe=False, columns=BOAT + ["file_name", "latitude", "longitude", "dtf"]).where(
        ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    valid = is_valid("dtf")
    key = F.struct((~valid).alias("i"), F.when(valid, F.col("dtf")).alias("d"), F.col("latitude").alias("l"))
    return rows.groupBy(*BOAT, "file_name").agg(F.min_by(F.struct("latitude", "longitude"), key).alias("p")).select(
        *BOAT, "file_name", "p.latitude", "p.longitude"
    )


def _axes(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{a}") for a in "xyz"]


def _gap(low: list[Column], high: list[Column], other_low: list[Column], other_high: list[Column]) -> Column:
    """Distance between two boxes, or between a box and a point."""
    sides = [F.greatest(a - d, c - b, F.lit(0.0)) for a, b, c, d in zip(low, high, other_low, other_high)]
    return F.sqrt(sum((s * s for s in sides[1:]), sides[0] * sides[0]))


def cubes_of(points: DataFrame) -> DataFrame:
    """One row per cube and file: its boats' bounding box, outermost positions, first boat and number.

    ``all_outer`` says that no boat of the cube is missing from ``outer``.
    """
    position = F.struct("latitude", "longitude")
    cubes = points.groupBy(*CUBE).agg(
        F.array_distinct(F.array(*[f(position, a) for a in "xyz" for f in (F.min_by, F.max_by)])).alias("outer"),
        *[f(a).alias(f"{name}_{a}") for a in "xyz" for name, f in (("low", F.min), ("high", F.max))],
        F.min(boat_order_key()).alias("first"),
        F.count(F.lit(1)).alias("boats"),
    )
    all_outer = F.size("outer") == F.col("boats")
    return cubes.withColumns({"all_outer": all_outer, "cube_id": F.monotonically_increasing_id()})


def in_blocks(cubes: DataFrame, place: str, reach: int = 0) -> DataFrame:
    """Each cube with every block that the cubes up to ``reach`` away on each axis lie in: eight at most."""
    block = lambda axis, shift: F.floor((F.col(f"{place}{axis}") + F.lit(shift)) / _BLOCK)
    for axis in "xyz":
        touched = F.array_distinct(F.array(block(axis, -reach), block(axis, reach)))
        cubes = cubes.withColumn(f"block_{axis}", F.explode(touched))
    return cubes


def cube_links(cubes: DataFrame, points: DataFrame, max_nm: float) -> DataFrame:
    """Distinct pairs ``(src, dst)`` of cubes that hold boats within ``max_nm`` of each other.

    ``cubes``: stored rows of :func:`cubes_of`; ``points``: the boats they were made of.
    """
    reach = _chord(max_nm) * (1 + 1e-9)
    near = lambda p, q: great_circle_nm(p["latitude"], p["longitude"], q["latitude"], q["longitude"]) <= max_nm
    boxes = cubes.drop("first", "boats")
    as_side = lambda side: boxes.select("file_name", *[F.col(c).alias(f"{side}_{c}") for c in boxes.columns[1:]])
    a, b = in_blocks(as_side("a"), "a_c", _REACH), in_blocks(as_side("b"), "b_c")
    gap = _gap(_axes("a_low_"), _axes("a_high_"), _axes("b_low_"), _axes("b_high_"))
    pairs = a.join(b, ["file_name", "block_x", "block_y", "block_z"]).where("a_cube_id < b_cube_id").where(gap <= reach)
    linked = F.exists("a_outer", lambda p: F.exists("b_outer", lambda q: near(p, q)))
    pairs = pairs.withColumn("linked", linked).where("linked OR NOT (a_all_outer AND b_all_outer)")
    pairs = stored(pairs.drop("block_x", "block_y", "block_z", "a_outer", "b_outer"), "cube-pairs")

    position = F.struct("latitude", "longitude").alias("p")
    in_reach = lambda side: _gap(_axes(f"{side}_low_"), _axes(f"{side}_high_"), _axes(""), _axes("")) <= reach
    apart = pairs.where("NOT linked")

    def boats_of(side: str, other: str) -> DataFrame:
        boats = points.select("file_name", *[F.col(c).alias(f"{side}_{c}") for c in CUBE[1:]], *"xyz", position)
        found = apart.join(boats, ["file_name", *[f"{side}_{c}" for c in CUBE[1:]]]).where(in_reach(other))
        return found.select("a_cube_id", "b_cube_id", F.col("p").alias(f"{side}_p"))

    found = boats_of("a", "b").join(boats_of("b", "a"), ["a_cube_id", "b_cube_id"]).where(near(F.col("a_p"), F.col("b_p")))
    ends = [F.col("a_cube_id").alias("src"), F.col("b_cube_id").alias("dst")]
    return pairs.where("linked").select(*ends).union(found.select(*ends).distinct())


def _chord(max_nm: float) -> float:
    return 2 * math.sin(max_nm / EARTH_RADIUS_NM / 2)


def proximity_groups(silver: DataFrame, max_nm: float = 10.0) -> DataFrame:
    side = _chord(max_nm) / math.sqrt(3)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = snapshot_points(silver).withColumns(point | {f"c{a}": F.floor(v / side) for a, v in point.items()})
    points = stored(points, "positions")
    cubes = stored(cubes_of(points), "cubes")
    labels = connected_components(cubes.select(F.col("cube_id").alias("id")), cube_links(cubes, points, max_nm))
    grouped = cubes.select(*CUBE, "cube_id", "first", "boats").join(labels.withColumnRenamed("id", "cube_id"), "cube_id")
    groups = grouped.groupBy("component").agg(F.min("first").alias("first"), F.sum("boats").alias("group_size"))
    groups = grouped.select(*CUBE, "component").join(groups, "component")
    return points.join(groups, CUBE).select(
        *BOAT,
        "file_name",
        F.col("first.sail").alias("group_sail"),
        F.col("first.sailor").alias("group_sailor"),
        "group_size",
    )
