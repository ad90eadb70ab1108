"""Projection and planar geometry as built-in Spark expressions.

Spherical Mercator with radius 6378137 m:  x = R·λ,  y = R·ln(tan(π/4 + φ/2)),
and back λ = x/R,  φ = atan(sinh(y/R)).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0
MEAN_EARTH_RADIUS = 6371008.8


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(3.141592653589793 / 4) + F.radians(lat) / 2))


def lon_from_mercator(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS))


def lat_from_mercator(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / F.lit(EARTH_RADIUS))))
