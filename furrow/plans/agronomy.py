"""Agronomy reports: frost, irrigation, soil moisture, humidity and crop growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.families import (
    CLIMATE,
    DRY_SOIL_THRESHOLD,
    HUMIDITY,
    SOIL,
    SOIL_MOISTURE,
    TEMPERATURE,
)
from furrow.functions.climate import dew_point, vapour_pressure_deficit
from furrow.functions.clock import DAY, HOUR, SECOND, micros_between, utc_date
from furrow.operators.ranking import exact_median, top_n_per_group
from furrow.operators.sequences import filled_forward, with_previous
from furrow.operators.series import Series
from furrow.operators.slicing import TimeSlicing
from furrow.sources.files import materialize
from furrow.sources.tables import read_history


def frost_episodes(
    spark: SparkSession, data_dir: str, max_pause: int = 2 * HOUR
) -> DataFrame:
    """Find each sensor's episodes at or below 0 degrees, ended by a warmer reading or a gap over ``max_pause``."""
    series = Series.of(read_history(spark, data_dir, CLIMATE), TEMPERATURE)
    runs = series.runs(
        F.expr("temperature <= 0"), lowest_of=F.col("temperature"), max_pause=max_pause
    )
    return runs.filter("label").selectExpr(
        "sensor_id",
        "run_start AS episode_start",
        "run_end AS episode_end",
        "points",
        "lowest AS min_temperature",
    )


def irrigation_events(
    spark: SparkSession,
    data_dir: str,
    rise_threshold: float = 12.0,
    max_gap: int = 3 * HOUR,
) -> DataFrame:
    """Detect irrigation events from moisture jumps between consecutive readings, with the hours between events."""
    time_since_previous = micros_between("previous.event_time", "event_time")

    def detect_events(
        points: DataFrame, key: str, slicing: TimeSlicing | None
    ) -> DataFrame:
        moisture_rises = (
            with_previous(points, key, "soil_moisture", slicing=slicing)
            .filter(
                (time_since_previous <= max_gap)
                & (F.expr("soil_moisture - previous.soil_moisture") > rise_threshold)
            )
            .withColumn("moisture_before", F.col("previous.soil_moisture"))
            .selectExpr(
                key, "event_time", "moisture_before", "soil_moisture AS moisture_after"
            )
        )
        return with_previous(moisture_rises, key, slicing=slicing)

    events = Series.of(read_history(spark, data_dir, SOIL), SOIL_MOISTURE).in_order(
        detect_events
    )
    return events.withColumn("hours_since_last", time_since_previous / HOUR).drop(
        "previous"
    )


def soil_drydown_rates(
    spark: SparkSession,
    data_dir: str,
    rise_threshold: float = 12.0,
    max_pause: int = 3 * HOUR,
    min_points: int = 12,
    min_duration: int = 12 * HOUR,
) -> DataFrame:
    """Fit an exponential decay to each probe's moisture between irrigation events and estimate the days until dry.

    A drydown period ends at a rise over ``rise_threshold`` or a gap over ``max_pause``. ``days_to_dry``
    is null for soil that starts dry, or that loses no more than a thousandth of its moisture a day.
    """
    is_same_period = micros_between("previous.event_time", "event_time") <= max_pause
    is_same_period &= F.expr("soil_moisture - previous.soil_moisture") <= rise_threshold

    def assign_drydown_periods(
        points: DataFrame, key: str, slicing: TimeSlicing | None
    ) -> DataFrame:
        lagged = with_previous(points, key, "soil_moisture", slicing=slicing)
        with_starts = lagged.withColumn(
            "spell_start", F.when(is_same_period, None).otherwise(F.col("event_time"))
        )
        return filled_forward(
            with_starts.drop("previous"), key, "spell_start", slicing=slicing
        )

    return (
        Series.of(
            read_history(spark, data_dir, SOIL).filter("soil_moisture > 0"),
            SOIL_MOISTURE,
        )
        .in_order(assign_drydown_periods)
        .withColumn("days", micros_between("spell_start", "event_time") / DAY)
        .groupBy("sensor_id", "spell_start")
        .agg(
            F.expr("max(event_time) AS spell_end"),
            F.expr("count(*) AS points"),
            F.expr(
                f"{DRY_SOIL_THRESHOLD} * exp(regr_intercept(ln(soil_moisture / {DRY_SOIL_THRESHOLD}), days)) AS start_moisture"
            ),
            F.expr(
                f"0 - regr_slope(ln(soil_moisture / {DRY_SOIL_THRESHOLD}), days) AS decay_per_day"
            ),
        )
        .filter(
            (F.col("points") >= min_points)
            & (micros_between("spell_start", "spell_end") >= min_duration)
        )
        .selectExpr(
            "*",
            f"CASE WHEN start_moisture > {DRY_SOIL_THRESHOLD} AND decay_per_day > 0.001"
            f" THEN ln(start_moisture / {DRY_SOIL_THRESHOLD}) / decay_per_day END AS days_to_dry",
        )
    )


def time_weighted_soil_moisture(
    spark: SparkSession, data_dir: str, max_hold: int = 2 * HOUR
) -> DataFrame:
    """Compute each sensor's daily time-weighted mean soil moisture and time below the dry threshold.

    Each value is carried forward until the next reading, for at most ``max_hold``.
    Intervals are split at midnight.
    """
    series = Series.of(read_history(spark, data_dir, SOIL), SOIL_MOISTURE)
    intervals = series.with_following().selectExpr(
        "sensor_id",
        "soil_moisture",
        "unix_micros(event_time) AS since",
        f"least(unix_micros(following.event_time), unix_micros(event_time) + {max_hold}) AS until",
    )
    return (
        intervals.withColumn(
            "day",
            F.expr(f"explode(sequence(since - pmod(since, {DAY}), until - 1, {DAY}))"),
        )
        .withColumn("held", F.expr(f"least(until, day + {DAY}) - greatest(since, day)"))
        .groupBy("sensor_id", utc_date("timestamp_micros(day)").alias("event_date"))
        .agg(
            F.expr(f"sum(held) / {SECOND} AS covered_seconds"),
            F.expr("sum(soil_moisture * held) / sum(held) AS avg_soil_moisture"),
            F.expr(
                f"sum(if(soil_moisture < {DRY_SOIL_THRESHOLD}, held, 0)) / {SECOND} AS dry_seconds"
            ),
        )
    )


def driest_zones_daily(
    spark: SparkSession, data_dir: str, num_zones: int = 10
) -> DataFrame:
    """Rank each day's driest zones by median soil moisture, to prioritise irrigation."""
    readings = materialize(
        read_history(spark, data_dir, SOIL)
        .filter(F.isnotnull("zone_code") & SOIL_MOISTURE.is_plausible())
        .select("zone_code", "sensor_id", "event_time", "soil_moisture")
        .distinct()
        .select(
            utc_date("event_time").alias("event_date"), "zone_code", "soil_moisture"
        )
    )
    medians = exact_median(readings, ["event_date", "zone_code"], "soil_moisture")
    return top_n_per_group(
        medians, ["event_date"], ["lower_median", "zone_code"], num_zones
    ).selectExpr(
        "event_date",
        "position AS dry_rank",
        "zone_code",
        "lower_median AS median_moisture",
        "size AS readings",
    )


def dew_point_and_vpd(
    spark: SparkSession, data_dir: str, condensation_margin: float = 2.0
) -> DataFrame:
    """Compute each sensor's daily dew point, vapour pressure deficit and count of near-condensation readings."""
    temperature = F.col("temperature")
    humidity = F.col("humidity")
    return (
        read_history(spark, data_dir, CLIMATE)
        .filter(TEMPERATURE.is_plausible() & HUMIDITY.is_plausible() & (humidity > 0))
        .select(CLIMATE.reading_columns)
        .distinct()
        .withColumn("dew_point", dew_point(temperature, humidity))
        .withColumn("vpd", vapour_pressure_deficit(temperature, humidity))
        .groupBy("sensor_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("dew_point").alias("avg_dew_point"),
            F.avg("vpd").alias("avg_vpd"),
            F.max("vpd").alias("max_vpd"),
            F.count_if(F.expr("temperature - dew_point") < condensation_margin).alias(
                "condensation_readings"
            ),
        )
    )


def growing_degree_days(
    spark: SparkSession, data_dir: str, base_temperature: float = 10.0
) -> DataFrame:
    """Compute each zone's daily and cumulative growing degree days above ``base_temperature``."""
    cumulative_window = (
        Window.partitionBy("zone_code")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.expr("(min_temperature + max_temperature) / 2")
    return (
        read_history(spark, data_dir, CLIMATE)
        .filter(F.isnotnull("zone_code") & TEMPERATURE.is_plausible())
        .groupBy("zone_code", utc_date("event_time").alias("event_date"))
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .withColumn("degree_days", F.greatest(midpoint - base_temperature, F.lit(0.0)))
        .withColumn("total_degree_days", F.sum("degree_days").over(cumulative_window))
    )
