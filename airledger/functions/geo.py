"""Geospatial expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are both in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(other_lat - lat) / 2)
    sin_half_dlon = F.sin(F.radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in km.

    These suit a spatial search grid: the poles and the antimeridian need no special handling, and the
    Euclidean distance never exceeds the great-circle distance.
    """
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row for a latitude or the grid column for a longitude, rounded down."""
    return F.floor(degrees * cells_per_degree).cast("int")
