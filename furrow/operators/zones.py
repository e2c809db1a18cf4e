"""Lookups for enriching readings with zone data from the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import Lookup

ZONE_COLUMNS = ["zone_code", "zone_name", "latitude", "longitude", "sensor_type"]


def listing_order() -> list[Column]:
    """Return the sort order used to select a single listing per sensor."""
    return [F.asc_nulls_last(name) for name in ZONE_COLUMNS]


def zone_lookup(listings: DataFrame) -> Lookup:
    """Build a zone lookup keyed by sensor. An unlisted sensor gets nulls, and one listed twice gets two rows."""
    return Lookup(listings.select("sensor_id", *ZONE_COLUMNS), "sensor_id")


def zone_memberships(listings: DataFrame) -> Lookup:
    """Build a lookup of distinct sensor-zone pairs, so that duplicate listings cannot bias a zone's mean."""
    return Lookup(
        listings.select("sensor_id", "zone_code").dropna().distinct(), "sensor_id"
    )


def primary_zone_lookup(listings: DataFrame) -> Lookup:
    """Build a lookup that maps each sensor to its lowest zone code."""
    return Lookup(
        listings.groupBy("sensor_id").agg(F.min("zone_code").alias("zone_code")),
        "sensor_id",
    )
