"""Geospatial reports based on sensor proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, SOIL, TEMPERATURE
from furrow.functions.clock import utc_date
from furrow.functions.geo import has_valid_coordinates, place
from furrow.operators.joins import join_aggregates
from furrow.operators.ranking import first_row_per_group
from furrow.operators.spatial import (
    ROWS_PER_SHARD,
    nearest_neighbours,
    pairs_within,
    with_cluster,
)
from furrow.sources.files import checkpoint_reliably
from furrow.sources.registry import read_listings
from furrow.sources.tables import read_history


def nearest_sensors(
    spark: SparkSession,
    data_dir: str,
    num_neighbours: int = 3,
    radius_m: float = 2000.0,
) -> DataFrame:
    """Find each sensor's nearest neighbours of the same type, for use as fallbacks if it fails."""
    locations = _get_sensor_locations(
        read_listings(spark, data_dir).filter("sensor_type IS NOT NULL")
    )
    return nearest_neighbours(
        locations, "sensor_id", "sensor_type", num_neighbours, radius_m
    ).selectExpr(
        "sensor_id",
        "position AS neighbour_rank",
        "neighbour AS neighbour_id",
        "distance_m",
    )


def sensor_sites(
    spark: SparkSession, data_dir: str, link_distance_m: float = 150.0
) -> DataFrame:
    """Group sensors into physical sites by single-linkage clustering, using the lowest sensor ID as the site ID."""
    clustered = checkpoint_reliably(
        with_cluster(
            _get_sensor_locations(read_listings(spark, data_dir)).drop("sensor_type"),
            link_distance_m,
        )
    )
    sites = clustered.groupBy("cluster").agg(
        F.min("sensor_id").alias("site_id"), F.count("*").alias("site_sensors")
    )
    return join_aggregates(clustered, sites, ["cluster"]).select(
        "sensor_id", "site_id", "site_sensors"
    )


def air_temperature_at_soil_probes(
    spark: SparkSession, data_dir: str, radius_m: float = 2000.0
) -> DataFrame:
    """Estimate each probe's daily air temperature from nearby thermometers, weighted by inverse squared distance.

    Sensors at the same location are pre-aggregated, so the cost scales with the number
    of distinct locations within ``radius_m`` of each other.
    """
    location_keys = ["event_date", "place"]
    sensor_day_keys = ["sensor_id", "event_date"]
    position_columns = [*sensor_day_keys, "latitude", "longitude"]
    positions = (
        _daily_positions(read_history(spark, data_dir, SOIL))
        .select(*position_columns)
        .distinct()
    )
    probes = checkpoint_reliably(
        first_row_per_group(
            positions, sensor_day_keys, ["latitude", "longitude"]
        ).withColumn("place", place())
    )
    thermometers = checkpoint_reliably(
        _daily_positions(
            read_history(spark, data_dir, CLIMATE).filter(TEMPERATURE.is_plausible())
        )
        .groupBy(*position_columns)
        .agg(F.sum("temperature").alias("total"), F.count("*").alias("readings"))
        .groupBy(*sensor_day_keys)
        .agg(
            F.min(place()).alias("place"),
            F.expr("sum(total) / sum(readings) AS temperature"),
        )
        .groupBy(*location_keys)
        .agg(F.count("*").alias("sensors"), F.avg("temperature").alias("temperature"))
    )
    estimates = (
        pairs_within(
            probes.select(*location_keys).distinct(),
            thermometers,
            radius_m,
            ["event_date"],
            ROWS_PER_SHARD,
        )
        .selectExpr(
            "origin.*",
            "target",
            "target.sensors / pow(greatest(distance_m, 1), 2) AS weight",
        )
        .groupBy(*location_keys)
        .agg(
            F.expr("sum(target.sensors) AS thermometers"),
            F.expr("sum(weight * target.temperature) / sum(weight) AS air_temperature"),
        )
    )
    return probes.join(estimates, location_keys, "left").selectExpr(
        "sensor_id",
        "event_date",
        "coalesce(thermometers, 0) AS thermometers",
        "air_temperature",
    )


def _get_sensor_locations(listings: DataFrame) -> DataFrame:
    """Return one location and type per non-null sensor ID, using the southernmost listing if there are several."""
    valid_listings = listings.filter(F.isnotnull("sensor_id") & has_valid_coordinates())
    deduplicated = first_row_per_group(
        valid_listings, ["sensor_id"], ["latitude", "longitude", "sensor_type"]
    )
    return deduplicated.select("sensor_id", "sensor_type", place().alias("place"))


def _daily_positions(history: DataFrame) -> DataFrame:
    return history.filter(has_valid_coordinates()).withColumn(
        "event_date", utc_date("event_time")
    )
