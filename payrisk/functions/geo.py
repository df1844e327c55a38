"""Distances between coordinates in degrees. The result is null if any coordinate is missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column
from payrisk.functions.numeric import finite_or_null

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.12


def haversine_km(
    lat_a: ColumnLike, lon_a: ColumnLike, lat_b: ColumnLike, lon_b: ColumnLike
) -> Column:
    """Return the great-circle distance in km."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    sin_half_dlat = F.sin((lat_b - lat_a) / 2)
    sin_half_dlon = F.sin((lon_b - lon_a) / 2)
    half_chord = F.sqrt(
        F.abs(
            F.pow(sin_half_dlat, 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(sin_half_dlon, 2)
        )
    )
    # Clamp the half chord, since floating-point error can push it slightly above 1 for antipodal points.
    distance = F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
    return F.when(finite_or_null(lat_a + lon_a + lat_b + lon_b).isNotNull(), distance)


def planar_km(
    lat_a: ColumnLike, lon_a: ColumnLike, lat_b: ColumnLike, lon_b: ColumnLike
) -> Column:
    """Return the equirectangular distance in km at the mean latitude, without wrapping at the antimeridian."""
    lat_a, lon_a, lat_b, lon_b = (
        as_column(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    scaled_dlon = (lon_a - lon_b) * F.cos(F.radians((lat_a + lat_b) / 2))
    return finite_or_null(
        F.sqrt(F.pow(lat_a - lat_b, 2) + F.pow(scaled_dlon, 2)) * KM_PER_DEGREE
    )
