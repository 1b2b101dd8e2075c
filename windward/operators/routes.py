"""Boats grouped by the route they chose, and how far each route got them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.operators.silver_view import BOAT, is_valid, silver_rows
from windward.sources.tables import stored

# A course is cut into this many stretches of equal distance to finish.
STRETCHES = 8


def route_offsets(silver: DataFrame) -> DataFrame:
    """Per boat: ``offsets`` from its fleet's mean position on every stretch, and its last ``dtf``.

    Offsets are nautical miles north and east, stretch by stretch; a stretch without
    a report of the boat has zeros, the fleet's own position.
    """
    rows = silver_rows(silver, dedupe=False).where(is_valid("dtf") & is_valid("latitude") & is_valid("longitude"))
    course = rows.groupBy("series").agg(F.max("dtf").alias("course"))
    done = 1 - F.col("dtf") / F.greatest("course", F.lit(1.0))
    stretch = F.greatest(F.least(F.floor(done * STRETCHES), F.lit(STRETCHES - 1)), F.lit(0)).cast("int")
    east = F.radians("longitude")
    mean_longitude = F.degrees(F.atan2(F.avg(F.sin(east)), F.avg(F.cos(east)))).alias("lon")
    places = rows.join(course, "series").groupBy(*BOAT, stretch.alias("stretch")).agg(
        F.avg("latitude").alias("lat"), mean_longitude, F.max(F.struct("file_ts", -F.col("dtf"))).alias("last")
    )
    places = stored(places, "boat-stretches").withColumn("longitude", F.col("lon"))
    fleet = places.groupBy("series", "stretch").agg(F.avg("lat").alias("fleet_lat"), mean_longitude.alias("fleet_lon"))
    turn = F.pmod(F.col("lon") - F.col("fleet_lon") + 180, F.lit(360.0)) - 180
    off = places.join(fleet, ["series", "stretch"]).select(
        *BOAT, "stretch", "last",
        (60 * (F.col("lat") - F.col("fleet_lat"))).alias("north"),
        (60 * turn * F.cos(F.radians("fleet_lat"))).alias("east"),
    )
    at = lambda c, i: F.coalesce(F.max(F.when(F.col("stretch") == i, F.col(c))), F.lit(0.0))
    return off.groupBy(*BOAT).agg(
        F.array(*[at(c, i) for i in range(STRETCHES) for c in ("north", "east")]).alias("offsets"),
        (-F.max("last")["col2"]).alias("dtf"),
    )


def route_clusters(silver: DataFrame, routes: int = 4, seed: int = 7) -> DataFrame:
    """Each boat's ``route`` (0 to ``routes`` - 1) with ``boats`` on it and their mean ``lead_nm``.

    One clustering serves all series, since offsets are relative to each fleet: a route
    number stands for the same kind of deviation everywhere.  ``lead_nm`` is how much
    closer to the finish a series' boats on that route were last seen than its fleet's mean.
    """
    boats = stored(route_offsets(silver), "route-offsets")
    if boats.isEmpty():
        return boats.selectExpr(*BOAT, "0 AS route", "dtf", "0L AS boats", "0D AS lead_nm")
    vectors = boats.withColumn("features", array_to_vector("offsets"))
    model = KMeans(k=routes, seed=seed, predictionCol="route").fit(vectors)
    on_route, fleet = Window.partitionBy("series", "route"), Window.partitionBy("series")
    return model.transform(vectors).select(
        *BOAT, "route", "dtf",
        F.count(F.lit(1)).over(on_route).alias("boats"),
        (F.avg("dtf").over(fleet) - F.avg("dtf").over(on_route)).alias("lead_nm"),
    )
