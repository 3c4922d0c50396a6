"""Great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrack.config import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees; null if one is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding may lift opposite points above 1. ``least`` would turn null into 1.
    return F.lit(2 * radius_km) * F.asin(F.when(a > 1, 1.0).otherwise(F.sqrt(a)))
