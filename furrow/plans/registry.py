"""Batch jobs that load and audit the zone registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, Family
from furrow.operators.joins import union_by_name
from furrow.operators.series import Series
from furrow.operators.validation import parse_valid_readings
from furrow.sources.registry import parse_documents, read_documents, read_listings
from furrow.sources.tables import (
    union_families,
    read_history,
    read_known_sensors,
    read_messages,
    registry_path,
)


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's status (``unreadable``, ``empty`` or ``ok``) and its zone and listing counts."""
    documents_df = parse_documents(read_documents(spark, registry_path(data_dir)))
    zone_sizes_expr = "coalesce(transform(document.zonas, zone -> coalesce(array_size(zone.sensores), 0)), array())"
    return documents_df.withColumn("sizes", F.expr(zone_sizes_expr)).selectExpr(
        "doc_id",
        "CASE WHEN document IS NULL THEN 'unreadable' WHEN size(sizes) = 0 THEN 'empty' ELSE 'ok' END AS status",
        "bigint(size(sizes)) AS zones",
        "bigint(size(filter(sizes, sensors -> sensors = 0))) AS empty_zones",
        "aggregate(sizes, 0L, (total, sensors) -> total + sensors) AS listings",
    )


def flatten_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the registry to one row per sensor listing, keeping raw values and skipping unreadable documents."""
    return read_listings(spark, data_dir)


def registry_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile known sensor IDs, the registry and topic traffic, and report each sensor's first failed check.

    Readings from an ``unlisted`` sensor are stored without a zone, and readings from a
    ``listed_repeatedly`` sensor are stored more than once.
    """
    known_sensors = read_known_sensors(spark, data_dir)

    def read_senders(family: Family) -> DataFrame:
        readings_df = parse_valid_readings(
            read_messages(spark, data_dir, family), family, known_sensors
        )
        return readings_df.select(
            "sensor_id", F.lit(family.sensor_type).alias("heard_as")
        )

    reading_counts_df = (
        union_families(read_senders).groupBy("sensor_id", "heard_as").count()
    )
    listings_df = (
        read_listings(spark, data_dir)
        .filter("sensor_id IS NOT NULL")
        .withColumn("listed", F.lit(True))
    )
    sensors_df = (
        union_by_name([reading_counts_df, listings_df, known_sensors.rows])
        .groupBy("sensor_id")
        .agg(
            F.expr("count(wire_id) > 0 AS known"),
            F.expr("count(listed) AS listings"),
            F.expr("count(DISTINCT zone_code) AS zones"),
            F.expr("coalesce(sum(count), 0) AS readings"),
            F.expr(
                "min(heard_as) = max(heard_as) AND min(heard_as) <=> min(sensor_type) AS type_matches"
            ),
        )
    )
    status_expr = """
        CASE WHEN NOT known THEN 'not_known'
             WHEN listings = 0 THEN 'unlisted'
             WHEN listings > 1 THEN 'listed_repeatedly'
             WHEN readings = 0 THEN 'silent'
             WHEN NOT type_matches THEN 'wrong_type'
             ELSE 'ok' END AS status
    """
    return sensors_df.selectExpr(
        "sensor_id", "listings", "zones", "readings", status_expr
    )


def sensor_zone_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each temperature sensor's zone validity periods from its readings, as the registry has no history."""
    series = Series(
        read_history(spark, data_dir, CLIMATE),
        "sensor_id",
        F.min("zone_code").alias("zone_code"),
    )
    return series.runs(F.col("zone_code")).selectExpr(
        "sensor_id",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "label AS zone_code",
        "points",
    )
