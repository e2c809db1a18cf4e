"""Rollup tables updated incrementally by each micro-batch, with no limit on late data.

Without a watermark Spark's state store could never evict a key, so these jobs keep
their state in the result table itself. Each rollup is mergeable: a batch is reduced
to partial aggregates, which are merged into the affected hours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, MEASURE_NAMES, TEMPERATURE
from furrow.functions.clock import HOUR, MINUTE, period_index, period_start
from furrow.operators.joins import Lookup
from furrow.operators.zones import zone_memberships
from furrow.sources.batch_tables import SnapshotTable, UpsertTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.registry import read_listings
from furrow.sources.tables import MESSAGE_KEY, union_families
from furrow.streaming.feeds import Feed, create_archive_feed
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
)

_WEIGHTED_MEAN_SQL = (
    "sum(avg_temperature * readings) / sum(readings) AS avg_temperature"
)


def hourly_table(spark: SparkSession, base: str) -> UpsertTable:
    schema = (
        "sensor_id string, window_start timestamp, readings bigint, avg_temperature double,"
        " min_temperature double, max_temperature double, last_batch_no int, event_hour bigint"
    )
    return UpsertTable(
        spark, table_path(base, "hourly_temperature"), schema, "event_hour"
    )


def start_hourly_table(
    readings: DataFrame, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each sensor's hourly temperature aggregates into ``hourly_table``, using only plausible readings."""
    table = hourly_table(readings.sparkSession, base)

    def merge_aggregates(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("sensor_id", "window_start", "event_hour").agg(
            F.expr("sum(readings) AS readings"),
            F.expr(_WEIGHTED_MEAN_SQL),
            F.expr("min(min_temperature) AS min_temperature"),
            F.expr("max(max_temperature) AS max_temperature"),
            F.expr("max(last_batch_no) AS last_batch_no"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.select(
            "sensor_id",
            period_start("event_time", HOUR).alias("window_start"),
            period_index("event_time", HOUR).alias("event_hour"),
            F.expr("1L AS readings"),
            *(
                F.expr(f"temperature AS {stat}_temperature")
                for stat in ("avg", "min", "max")
            ),
            F.expr("batch_no AS last_batch_no"),
        )
        table.upsert(merge_aggregates(partial_aggs), batch_id, merge_aggregates)

    stream = readings.filter(TEMPERATURE.is_plausible()).select(
        "sensor_id", "event_time", "temperature", "batch_no"
    )
    return start_foreach_batch(stream, table.checkpoint, upsert_batch, trigger)


def zone_windows_table(spark: SparkSession, base: str) -> UpsertTable:
    schema = (
        "zone_code bigint, window_start timestamp, window_end timestamp, readings bigint,"
        " avg_temperature double, max_temperature double, event_hour bigint"
    )
    return UpsertTable(
        spark, table_path(base, "zone_sliding_temperature"), schema, "event_hour"
    )


def start_zone_windows(
    readings: DataFrame,
    memberships: Lookup,
    base: str,
    step_minutes: int = 15,
    steps_per_window: int = 4,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each zone's sliding-window temperature aggregates into ``zone_windows_table``.

    Each window spans ``steps_per_window`` steps. Readings are pre-aggregated per step,
    so only the partial aggregates are replicated across overlapping windows.
    """
    table = zone_windows_table(readings.sparkSession, base)

    def merge_aggregates(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(
            "zone_code", "window_start", "window_end", "event_hour"
        ).agg(
            F.expr("sum(readings) AS readings"),
            F.expr(_WEIGHTED_MEAN_SQL),
            F.expr("max(max_temperature) AS max_temperature"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = (
            memberships.attach(batch_df, "inner")
            .groupBy(
                "zone_code",
                period_start("event_time", step_minutes * MINUTE).alias("step"),
            )
            .agg(
                F.expr("count(*) AS readings"),
                F.expr("avg(temperature) AS avg_temperature"),
                F.expr("max(temperature) AS max_temperature"),
            )
            .withColumn(
                "window",
                F.window(
                    "step",
                    f"{steps_per_window * step_minutes} minutes",
                    f"{step_minutes} minutes",
                ),
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
            .withColumn("event_hour", period_index("window_start", HOUR))
        )
        table.upsert(partial_aggs.drop("step", "window"), batch_id, merge_aggregates)

    stream = readings.filter(TEMPERATURE.is_plausible()).select(
        "sensor_id", "event_time", "temperature"
    )
    return start_foreach_batch(stream, table.checkpoint, upsert_batch, trigger)


def latest_table(spark: SparkSession, base: str) -> SnapshotTable:
    measure_fields = ", ".join(f"{name} double" for name in MEASURE_NAMES)
    schema = (
        "topic string, sensor_id string, event_time timestamp, record_time timestamp,"
        f" msg_partition bigint, msg_offset bigint, {measure_fields}, readings bigint"
    )
    return SnapshotTable(spark, table_path(base, "latest_readings"), schema)


def start_latest_readings(
    feed: Feed, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the latest reading per sensor and topic in ``latest_table``. Late data never overwrites newer data."""
    table = latest_table(feed.spark, base)
    ordering_columns = ["event_time", "record_time", *MESSAGE_KEY, *MEASURE_NAMES]

    def update_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        by_sensor_topic = batch_df.unionByName(table.read(before=batch_id)).groupBy(
            "sensor_id", "topic"
        )
        latest_df = by_sensor_topic.agg(
            F.max(F.struct(*ordering_columns)).alias("newest"),
            F.sum("readings").alias("readings"),
        )
        table.write(
            latest_df.select("topic", "sensor_id", "newest.*", "readings"), batch_id
        )

    stream = union_families(feed.readings).selectExpr(
        "topic", "sensor_id", *ordering_columns, "1L AS readings"
    )
    return start_foreach_batch(stream, table.checkpoint, update_snapshot, trigger)


def incremental_hourly_table(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Update and return the hourly temperature aggregates. Late readings are merged into their event hour."""
    base = base or create_scratch_dir(spark)
    await_all(
        [
            start_hourly_table(
                create_archive_feed(spark, data_dir).readings(CLIMATE), base
            )
        ]
    )
    return hourly_table(spark, base).read().drop("event_hour")


def stream_zone_sliding_avg(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Update and return each zone's temperature aggregates over one-hour windows that slide every 15 minutes."""
    base = base or create_scratch_dir(spark)
    feed = create_archive_feed(spark, data_dir)
    memberships = feed.prepared(
        zone_memberships(read_listings(spark, data_dir)).stored(), CLIMATE
    )
    await_all([start_zone_windows(feed.readings(CLIMATE), memberships, base)])
    return zone_windows_table(spark, base).read().drop("event_hour")


def stream_latest_readings(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Update and return the table of latest readings per sensor and topic."""
    base = base or create_scratch_dir(spark)
    await_all([start_latest_readings(create_archive_feed(spark, data_dir), base)])
    return latest_table(spark, base).read().drop("record_time", *MESSAGE_KEY)
