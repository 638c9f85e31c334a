"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from latebird.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.01


def _haversine(a: Column, b: Column) -> Column:
    return F.pow(sin(F.abs(a - b) / 2), 2)


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between points in degrees, or null if any input is null.

    The haversine formula is numerically stable for nearby points and exactly 0 for identical ones.
    """
    lat1, lon1, lat2, lon2 = (radians(degrees) for degrees in (lat1, lon1, lat2, lon2))
    half_chord_squared = _haversine(lat1, lat2) + cos(lat1) * cos(lat2) * _haversine(
        lon1, lon2
    )
    # For antipodal points, rounding error can push the argument just outside the domain of asin.
    half_angle = nanvl(asin(sqrt(F.abs(half_chord_squared))), pi() / 2)
    return 2 * EARTH_RADIUS_KM * half_angle
