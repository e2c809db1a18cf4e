"""Thermometer health checks on the stored readings: outages, stuck values, spikes and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, TEMPERATURE
from furrow.functions.clock import (
    HOUR,
    SECOND,
    hour_of_day,
    micros_between,
    add_micros,
    utc_date,
)
from furrow.operators.lookback import moments
from furrow.operators.peers import compute_peer_drift
from furrow.operators.ranking import median_of_histogram
from furrow.operators.sequences import with_previous
from furrow.operators.series import Series, hourly_means
from furrow.operators.slicing import TimeSlicing
from furrow.sources.files import materialize
from furrow.sources.tables import read_history


def sensor_outages(
    spark: SparkSession, data_dir: str, usual_gaps: int = 3
) -> DataFrame:
    """Find reporting gaps that exceed both one hour and ``usual_gaps`` times the sensor's median gap."""
    gap_duration = micros_between("gap_start", "gap_end")
    return (
        Series(read_history(spark, data_dir, CLIMATE), "sensor_id")
        .in_order(_find_long_gaps)
        .filter(gap_duration > usual_gaps * F.col("median_gap"))
        .withColumns(
            {
                "gap_seconds": gap_duration / SECOND,
                "usual_seconds": F.col("median_gap") / SECOND,
            }
        )
        .drop("median_gap")
    )


def _find_long_gaps(
    instants: DataFrame, key: str, slicing: TimeSlicing | None
) -> DataFrame:
    """Return each gap longer than an hour, with the ``median_gap`` for its key.

    The median can be computed with a direct sort: a series has few distinct gap durations,
    since k of them span at least k * k / 2 microseconds. The collected list is also bounded,
    as at most 24 gaps a day are longer than an hour.
    """
    gaps = with_previous(instants, key, slicing=slicing).filter("previous IS NOT NULL")
    gap_duration = micros_between("previous.event_time", "event_time")
    long_gap_end = F.when(gap_duration > HOUR, F.col("event_time")).alias("gap_end")
    histogram = gaps.groupBy(key, gap_duration.alias("value"), long_gap_end).agg(
        F.count("*").alias("weight")
    )
    gap_start = add_micros("gap_end", -F.col("value")).alias("gap_start")
    long_gap = F.when(F.isnotnull("gap_end"), F.struct(gap_start, "gap_end"))
    medians = median_of_histogram(
        histogram, [key], F.collect_list(long_gap).alias("long_gaps")
    )
    return medians.selectExpr(key, "inline(long_gaps)", "lower_median AS median_gap")


def sensor_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of the fleet's active hours in which each thermometer sent a plausible reading.

    Days on which a sensor sent nothing are included. Each day's hours are encoded as a bitmask,
    so they can be aggregated before the shuffle. The fleet calendar has one entry per date and
    does not grow with message volume.
    """
    hour_bit = F.expr("shiftleft(1, int(hour))")
    daily_bitmasks = materialize(
        read_history(spark, data_dir, CLIMATE)
        .withColumn("hour", hour_of_day("event_time"))
        .groupBy("sensor_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.bit_or(hour_bit).alias("heard"),
            F.bit_or(F.when(TEMPERATURE.is_plausible(), hour_bit)).alias("usable"),
        )
    )
    calendar = (
        daily_bitmasks.groupBy("event_date")
        .agg(F.expr("bit_count(bit_or(heard)) AS fleet_hours"))
        .agg(F.expr("collect_list(struct(event_date, fleet_hours))"))
    )
    sensor_calendars = (
        daily_bitmasks.select("sensor_id")
        .distinct()
        .withColumn("calendar", calendar.scalar())
    )
    return (
        sensor_calendars.select("sensor_id", F.inline_outer("calendar"))
        .join(daily_bitmasks, ["sensor_id", "event_date"], "left")
        .selectExpr(
            "sensor_id",
            "event_date",
            "fleet_hours",
            "coalesce(bit_count(heard), 0) AS hours_heard",
            "coalesce(bit_count(usable), 0) AS hours_usable",
        )
        .withColumn("uptime", F.expr("hours_usable / fleet_hours"))
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_points: int = 6, min_length: int = 3 * HOUR
) -> DataFrame:
    """Find long runs in which a thermometer reported exactly the same temperature."""
    return (
        Series.of(read_history(spark, data_dir, CLIMATE), TEMPERATURE)
        .runs(F.col("temperature"))
        .filter(
            (F.col("points") >= min_points)
            & (micros_between("run_start", "run_end") >= min_length)
        )
        .selectExpr(
            "sensor_id", "run_start", "run_end", "label AS temperature", "points"
        )
    )


def temperature_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = 6,
    min_points: int = 5,
    deviations: float = 4.0,
) -> DataFrame:
    """Find readings more than ``deviations`` standard deviations from the sensor's mean over the preceding hours."""
    return (
        Series.of(read_history(spark, data_dir, CLIMATE), TEMPERATURE)
        .with_trailing(baseline_hours * HOUR, moments("temperature"), include_own=False)
        .filter(f"recent.n >= {min_points} AND recent.low < recent.high")
        .selectExpr(
            "* EXCEPT (recent)",
            "recent.n AS baseline_points",
            "recent.mean AS baseline_mean",
            "sqrt(try_divide(recent.variance * recent.n, recent.n - 1)) AS baseline_stddev",
        )
        .filter(f"abs(temperature - baseline_mean) > {deviations} * baseline_stddev")
        .withColumn(
            "z_score",
            F.expr("try_divide(temperature - baseline_mean, baseline_stddev)"),
        )
    )


def sensor_peer_drift(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Compute each thermometer's offset from its zone's hourly median, and the drift rate in degrees per day."""
    zoned_readings = read_history(spark, data_dir, CLIMATE).filter(
        "zone_code IS NOT NULL"
    )
    means = materialize(
        hourly_means(zoned_readings, TEMPERATURE, "zone_code", "sensor_id")
    )
    return compute_peer_drift(means, ["zone_code"], "temperature").filter(
        F.col("hours") >= min_hours
    )
