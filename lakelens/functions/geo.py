"""Great-circle distance between two points, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nautical miles per degree of arc (60) times statute miles per nautical mile (1.1515).
MILES_PER_DEGREE = 60 * 1.1515
# Unit factors applied to statute miles: kilometres and nautical miles.
KM_PER_MILE = 1.609344
NAUTICAL_PER_MILE = 0.8684


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_distance(lat1, lon1, lat2, lon2, unit: str = "K") -> Column:
    """Distance by the spherical law of cosines.

    ``unit`` 'K' gives kilometres, 'N' nautical miles and anything else statute
    miles. Coordinates are widened to double; equal points give 0, and the
    cosine is clamped to [-1, 1] so rounding never produces NaN.
    """
    la1, lo1, la2, lo2 = (_col(c).cast("double") for c in (lat1, lon1, lat2, lon2))
    cos_c = F.sin(F.radians(la1)) * F.sin(F.radians(la2)) + F.cos(F.radians(la1)) * F.cos(
        F.radians(la2)
    ) * F.cos(F.radians(lo1 - lo2))
    clamped = F.when(cos_c > 1.0, F.lit(1.0)).when(cos_c < -1.0, F.lit(-1.0)).otherwise(cos_c)
    miles = F.degrees(F.acos(clamped)) * F.lit(MILES_PER_DEGREE)
    if unit == "K":
        scaled = miles * F.lit(KM_PER_MILE)
    elif unit == "N":
        scaled = miles * F.lit(NAUTICAL_PER_MILE)
    else:
        scaled = miles
    same = (la1 == la2) & (lo1 == lo2)
    return F.when(same, F.lit(0.0)).otherwise(scaled)
