"""Spherical geometry on signed decimal degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in nautical miles.
EARTH_RADIUS_NM = 3440.065


def great_circle_nm(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in nautical miles, in double precision."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_NM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
