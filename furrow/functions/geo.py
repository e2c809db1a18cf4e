"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not (0, 0), the default of an unset receiver."""
    return F.expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
        " AND (latitude != 0 OR longitude != 0)"
    )


def place() -> Column:
    """Build a struct of ``latitude``, ``longitude`` and Earth-centred (ECEF) x, y and z in metres.

    A grid over x, y and z needs no special case for the poles or the antimeridian.
    """
    parallel_radius = f"{EARTH_RADIUS_M}D * cos(radians(latitude))"
    return F.expr(
        f"struct(latitude, longitude, {parallel_radius} * cos(radians(longitude)) AS x,"
        f" {parallel_radius} * sin(radians(longitude)) AS y, {EARTH_RADIUS_M}D * sin(radians(latitude)) AS z)"
    )


def distance_m(from_col: str, to_col: str) -> Column:
    """Compute the great-circle (haversine) distance in metres between two ``place`` columns."""
    sin_half_dlat = f"sin(radians({to_col}.latitude - {from_col}.latitude) / 2)"
    sin_half_dlon = f"sin(radians({to_col}.longitude - {from_col}.longitude) / 2)"
    cos_lat_product = (
        f"cos(radians({from_col}.latitude)) * cos(radians({to_col}.latitude))"
    )
    return F.expr(
        f"2 * {EARTH_RADIUS_M}D * asin(sqrt(least(1, pow({sin_half_dlat}, 2) + {cos_lat_product} * pow({sin_half_dlon}, 2))))"
    )
