"""Join the soil and temperature streams to enrich dry soil readings with recent zone temperatures.

Either side may arrive first, with unbounded lateness. A stream-stream join would have to keep
both in the state store indefinitely, and would emit every matching pair. Instead, both sides
go to a staging table partitioned by hour, and each batch recomputes the hours it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import (
    CLIMATE,
    DRY_SOIL_THRESHOLD,
    SOIL,
    SOIL_MOISTURE,
    TEMPERATURE,
)
from furrow.functions.clock import MINUTE
from furrow.operators.joins import Lookup, union_by_name
from furrow.operators.lookback import MergeableAggregate
from furrow.operators.series import Series
from furrow.operators.zones import primary_zone_lookup
from furrow.sources.batch_tables import UpsertTable
from furrow.sources.files import cached, create_scratch_dir, table_path
from furrow.sources.registry import read_listings
from furrow.sources.tables import MESSAGE_KEY, with_event_hour
from furrow.streaming.feeds import create_archive_feed
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
)

LOOKBACK = 30 * MINUTE

_DRY_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, sensor_id string, zone_code bigint,"
    " event_time timestamp, soil_moisture double"
)


def dry_heat_table(spark: SparkSession, base: str) -> UpsertTable:
    schema = (
        f"{_DRY_SCHEMA}, air_readings bigint, max_temperature double, event_hour bigint"
    )
    return UpsertTable(spark, table_path(base, "dry_soil_heat"), schema, "event_hour")


def with_recent_heat(dry_soil: DataFrame, air: DataFrame) -> DataFrame:
    """Add ``air_readings`` and ``max_temperature``, aggregated per zone over a trailing ``LOOKBACK`` window."""

    def merge(a: Column, b: Column) -> Column:
        reading_count = F.zeroifnull(a["air_readings"]) + F.zeroifnull(
            b["air_readings"]
        )
        max_temperature = F.greatest(a["max_temperature"], b["max_temperature"])
        return F.struct(
            reading_count.alias("air_readings"),
            max_temperature.alias("max_temperature"),
        )

    window_agg = MergeableAggregate(
        {"air_readings": (F.sum, "readings"), "max_temperature": (F.max, "hottest")},
        merge,
    )
    join_keys = ["zone_code", "event_time"]
    timeline = union_by_name(
        [air.select(*join_keys, "temperature"), dry_soil.select(join_keys)]
    ).filter("zone_code IS NOT NULL")
    agg_exprs = [
        "count(temperature) AS readings",
        "max(temperature) AS hottest",
        "any(temperature IS NULL) AS asked",
    ]
    windowed = Series(timeline, "zone_code", *map(F.expr, agg_exprs)).with_trailing(
        LOOKBACK, window_agg, include_own=True
    )
    return dry_soil.join(
        windowed.filter("asked").select(*join_keys, "recent.*"), join_keys, "left"
    ).fillna({"air_readings": 0})


def start_dry_heat_join(
    soil: DataFrame,
    air: DataFrame,
    zones: Lookup,
    base: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep ``dry_heat_table`` up to date from the streams of soil and air readings."""
    spark = soil.sparkSession
    target = dry_heat_table(spark, base)
    staging_schema = f"{_DRY_SCHEMA}, temperature double, event_hour bigint"
    staging = UpsertTable(
        spark, table_path(base, "dry_soil_and_air"), staging_schema, "event_hour"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_hours = set(map(int, staging.partitions_of(batch)))
            if not staging.has_batch(batch_id):
                staging.write(
                    staging.read_partitions(batch_hours).unionByName(
                        zones.attach(batch)
                    ),
                    batch_id,
                )
        affected_hours = batch_hours | {hour + 1 for hour in batch_hours}
        staged = staging.read_partitions(
            affected_hours | {hour - 1 for hour in batch_hours}
        )
        dry_readings = staged.filter(
            F.col("event_hour").isin(affected_hours) & F.isnotnull("soil_moisture")
        ).drop("temperature")
        target.write(
            with_recent_heat(dry_readings, staged.filter("temperature IS NOT NULL")),
            batch_id,
        )

    dry_soil = soil.filter(
        SOIL_MOISTURE.is_plausible() & (F.col("soil_moisture") < DRY_SOIL_THRESHOLD)
    )
    plausible_air = air.filter(TEMPERATURE.is_plausible()).select(
        "sensor_id", "event_time", "temperature"
    )
    stream = dry_soil.select(*MESSAGE_KEY, *SOIL.reading_columns).unionByName(
        plausible_air, allowMissingColumns=True
    )
    return start_foreach_batch(
        with_event_hour(stream), target.checkpoint, process_batch, trigger
    )


def stream_dry_soil_heat_join(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Return each dry soil reading with its zone's air reading count and max temperature in the prior 30 minutes."""
    base = base or create_scratch_dir(spark)
    feed = create_archive_feed(spark, data_dir)
    zones = feed.prepared(
        primary_zone_lookup(read_listings(spark, data_dir)).stored(), CLIMATE
    )
    await_all(
        [start_dry_heat_join(feed.readings(SOIL), feed.readings(CLIMATE), zones, base)]
    )
    return dry_heat_table(spark, base).read().drop("event_hour")
