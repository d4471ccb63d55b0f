"""Great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in km between two points in degrees; null unless all inputs are finite."""
    lat_a_rad = radians(lat_a)
    lat_b_rad = radians(lat_b)
    hav_lon = _haversine(radians(lon_b) - radians(lon_a))
    hav_angle = (
        _haversine(lat_b_rad - lat_a_rad) + cos(lat_a_rad) * cos(lat_b_rad) * hav_lon
    )
    # Floating-point error can push the haversine just outside [0, 1]. Null and NaN fail the comparison.
    clamped = when(hav_angle < 2, least(F.abs(hav_angle), lit(1.0)))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def _haversine(angle: Column) -> Column:
    return sin(angle / 2) ** 2
