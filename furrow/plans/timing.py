"""Event-time analysis: device clock skew, late data, and hourly windows that span multiple batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.families import CLIMATE, FAMILIES, TEMPERATURE, Family
from furrow.functions.clock import (
    HOUR,
    MINUTE,
    micros_between,
    period_start,
    add_micros,
)
from furrow.operators.joins import Lookup
from furrow.operators.ranking import exact_median
from furrow.sources.files import checkpoint_reliably, materialize
from furrow.sources.retained import read_retained_outcomes, read_retained_readings
from furrow.sources.tables import MESSAGE_KEY

_DEVICE_KEY = ["topic", "sensor_id"]


def sensor_clock_skew(
    spark: SparkSession, data_dir: str, tolerance: int = 5 * MINUTE
) -> DataFrame:
    """Compute each device's clock skew from record time, in microseconds (negative if the device is behind).

    Clocks are flagged by median skew, so a few resets do not cause a false positive.
    """
    clock_skew_df = materialize(
        _read_with_clock_skew(spark, data_dir, FAMILIES).select(*_DEVICE_KEY, "skew")
    )
    return exact_median(clock_skew_df, _DEVICE_KEY, "skew").selectExpr(
        *_DEVICE_KEY,
        "size AS messages",
        "least AS min_skew_us",
        "lower_median AS median_skew_us",
        "greatest AS max_skew_us",
        f"abs(lower_median) > {tolerance} AS clock_wrong",
    )


def correct_device_clocks(
    spark: SparkSession, data_dir: str, tolerance: int = 5 * MINUTE
) -> DataFrame:
    """Compute a corrected timestamp for each CO2 and soil reading whose clock skew exceeds ``tolerance``.

    A consistent skew is corrected by the device's ``median_offset``, which preserves the
    intervals between readings and still allows resends to be deduplicated. If the offset does
    not explain the skew (e.g. after a clock reset), fall back to ``record_time``.
    """
    device_clock_families = [family for family in FAMILIES if family.device_clock]
    columns = ["topic", *MESSAGE_KEY, "sensor_id", "event_time"]
    readings_df = materialize(
        _read_with_clock_skew(spark, data_dir, device_clock_families).select(
            *columns, "skew"
        )
    )
    median_skew_df = checkpoint_reliably(
        exact_median(readings_df, _DEVICE_KEY, "skew").select(
            *_DEVICE_KEY, "lower_median"
        )
    )
    is_near_median = f"abs(skew - lower_median) <= {tolerance}"
    return (
        Lookup(median_skew_df, *_DEVICE_KEY)
        .attach(readings_df.filter(f"abs(skew) > {tolerance}"))
        .select(
            *columns,
            add_micros(
                "event_time", F.expr(f"-if({is_near_median}, lower_median, skew)")
            ).alias("corrected_time"),
            F.expr(f"if({is_near_median}, 'median_offset', 'record_time') AS method"),
        )
    )


def _read_with_clock_skew(
    spark: SparkSession, data_dir: str, families: Sequence[Family]
) -> DataFrame:
    readings_df = read_retained_readings(
        spark, data_dir, [family.by_device_clock() for family in families]
    )
    return readings_df.withColumn("skew", micros_between("record_time", "event_time"))


def event_time_watermark(
    spark: SparkSession, data_dir: str, lateness: int = 5 * MINUTE
) -> DataFrame:
    """Compute the watermark at the start of each batch and count the batch's late readings.

    ``closed_hour_readings`` counts readings whose entire hourly window was behind the watermark.
    """
    readings_df = materialize(
        read_retained_readings(spark, data_dir).select(
            "topic", "batch_no", "event_time"
        )
    )
    prior_batches_window = (
        Window.partitionBy("topic")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        readings_df.groupBy("topic", "batch_no")
        .agg(F.max("event_time").alias("newest"))
        .select(
            "topic",
            "batch_no",
            add_micros(F.max("newest").over(prior_batches_window), -lateness).alias(
                "watermark"
            ),
        )
    )
    return (
        Lookup(checkpoint_reliably(watermarks_df), "topic", "batch_no")
        .attach(readings_df)
        .groupBy("topic", "batch_no", "watermark")
        .agg(
            F.count("*").alias("readings"),
            F.expr("count_if(event_time < watermark) AS late_readings"),
            F.count_if(F.col("event_time") < period_start("watermark", HOUR)).alias(
                "closed_hour_readings"
            ),
            F.min("event_time").alias("oldest_event_time"),
        )
    )


def lateness_losses(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (0, 5, 30, 120, 720, 1440),
) -> DataFrame:
    """Count the readings that the streaming hourly aggregation would drop for each allowed lateness.

    A stream drops a reading if its hourly window was closed by the watermark from two batches
    earlier. This only needs counts per batch and hour, so all thresholds are evaluated in one pass.
    """
    batch_window = Window.partitionBy("topic").orderBy("batch_no")
    watermark_window = (
        Window.partitionBy("topic")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    is_dropped = (
        micros_between("hour", "newest_obeyed")
        >= HOUR + F.col("lateness_minutes").cast("bigint") * MINUTE
    )
    return (
        read_retained_outcomes(spark, data_dir)
        .groupBy("topic", "batch_no", period_start("event_time", HOUR).alias("hour"))
        .agg(F.count("event_time").alias("count"), F.max("event_time").alias("newest"))
        .withColumn("position", F.dense_rank().over(batch_window))
        .withColumn("newest_obeyed", F.max("newest").over(watermark_window))
        .withColumn("lateness_minutes", F.explode(F.lit(sorted(set(minutes)))))
        .groupBy("topic", "lateness_minutes")
        .agg(
            F.sum("count").alias("readings"),
            F.sum(F.when(is_dropped, F.col("count")).otherwise(0)).alias("dropped"),
        )
        .withColumn("dropped_share", F.try_divide("dropped", "readings"))
    )


def split_hour_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose plausible temperatures span multiple batches, with the maximum error of a per-batch mean."""
    batch_means_df = (
        read_retained_readings(spark, data_dir, [CLIMATE])
        .filter(TEMPERATURE.is_plausible())
        .groupBy(
            "sensor_id",
            period_start("event_time", HOUR).alias("window_start"),
            "batch_no",
        )
        .agg(F.count("*").alias("count"), F.avg("temperature").alias("mean"))
    )
    weighted_mean_expr = "sum(mean * count) / sum(count)"
    hourly_df = batch_means_df.groupBy("sensor_id", "window_start").agg(
        F.expr("count(*) AS batches"),
        F.expr(f"{weighted_mean_expr} AS avg_temperature"),
        F.expr(
            f"greatest(max(mean) - {weighted_mean_expr}, {weighted_mean_expr} - min(mean)) AS worst_error"
        ),
    )
    return hourly_df.filter("batches > 1")
