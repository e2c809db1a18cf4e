"""Incrementally aggregate daily climate per zone from the raw table, without re-reading the topic.

The pipeline has three tables: deduplicated readings partitioned by hour, hourly zone aggregates
and daily zone aggregates. A batch recomputes only the affected hours from the readings, and the
affected dates from the hourly aggregates, so duplicates are removed however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, TEMPERATURE
from furrow.operators.zones import zone_lookup
from furrow.sources.batch_tables import UpsertTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.registry import read_listings
from furrow.sources.tables import with_event_date, with_event_hour
from furrow.streaming.feeds import create_archive_feed
from furrow.streaming.ingest import FamilyTables
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
)


def daily_climate_table(spark: SparkSession, base: str) -> UpsertTable:
    schema = (
        "zone_code bigint, readings bigint, hours int,"
        " avg_temperature double, min_hourly double, max_hourly double, event_date date"
    )
    return UpsertTable(
        spark, table_path(base, "zone_daily_climate"), schema, "event_date"
    )


def read_daily_climate(spark: SparkSession, base: str) -> DataFrame:
    daily = daily_climate_table(spark, base).read()
    return daily.select(
        "zone_code", "event_date", *daily.drop("zone_code", "event_date").columns
    )


def start_daily_climate(
    raw: DataFrame, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep ``daily_climate_table`` up to date from a stream of the raw temperature table."""
    spark = raw.sparkSession
    daily_table = daily_climate_table(raw.sparkSession, base)
    readings_schema = "zone_code bigint, sensor_id string, event_time timestamp, temperature double, event_hour bigint"
    readings_table = UpsertTable(
        spark, table_path(base, "zone_readings"), readings_schema, "event_hour"
    )
    hourly_schema = "zone_code bigint, event_hour bigint, readings bigint, temperature double, event_date date"
    hourly_table = UpsertTable(
        spark, table_path(base, "zone_hourly_climate"), hourly_schema, "event_date"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = (
            batch.select("event_hour", "event_date")
            .distinct()
            .selectExpr("event_hour", "string(event_date)")
        )
        date_by_hour = dict(partitions.collect())
        dates = set(date_by_hour.values())
        if not readings_table.has_batch(batch_id):
            readings_table.write(
                readings_table.read_partitions(date_by_hour)
                .unionByName(batch.drop("event_date"))
                .distinct(),
                batch_id,
            )
        if not hourly_table.has_batch(batch_id):
            unchanged = hourly_table.read_partitions(dates).filter(
                ~F.col("event_hour").isin(list(date_by_hour))
            )
            hourly_table.write(
                unchanged.unionByName(
                    _aggregate_zone_hourly(readings_table.read_partitions(date_by_hour))
                ),
                batch_id,
            )
        daily_table.write(
            _aggregate_zone_daily(hourly_table.read_partitions(dates)), batch_id
        )

    valid = raw.filter(F.isnotnull("zone_code") & TEMPERATURE.is_plausible())
    stream = with_event_date(
        with_event_hour(
            valid.select("zone_code", "sensor_id", "event_time", "temperature")
        )
    )
    return start_foreach_batch(stream, daily_table.checkpoint, process_batch, trigger)


def _aggregate_zone_hourly(readings: DataFrame) -> DataFrame:
    """Average the per-sensor means by zone and hour, so each sensor has equal weight regardless of volume."""
    group_keys = ["zone_code", "event_hour", "event_date"]
    return (
        with_event_date(readings)
        .groupBy(*group_keys, "sensor_id")
        .agg(F.expr("count(*) AS readings"), F.expr("avg(temperature) AS temperature"))
        .groupBy(group_keys)
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("avg(temperature) AS temperature"),
        )
    )


def _aggregate_zone_daily(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("zone_code", "event_date").agg(
        F.expr("sum(readings) AS readings"),
        F.expr("int(count(*)) AS hours"),
        F.expr("avg(temperature) AS avg_temperature"),
        F.expr("min(temperature) AS min_hourly"),
        F.expr("max(temperature) AS max_hourly"),
    )


def stream_daily_climate_from_raw(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Stream the temperature topic into its raw table, then aggregate that table into daily temperatures per zone."""
    base = base or create_scratch_dir(spark)
    tables = FamilyTables(spark, CLIMATE, base)
    await_all(
        [
            tables.start_raw(
                create_archive_feed(spark, data_dir),
                zone_lookup(read_listings(spark, data_dir)).stored(),
            )
        ]
    )
    await_all([start_daily_climate(tables.follow_raw(), base)])
    return read_daily_climate(spark, base)
