"""Resampling, downsampling, smoothing and random sampling of the stored time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.families import CLIMATE, CO2, GAS, TEMPERATURE
from furrow.functions.clock import HOUR, SECOND, period_index, period_start
from furrow.operators.ranking import top_n_per_group
from furrow.operators.series import Series
from furrow.sources.tables import read_history


def resample_temperature(
    spark: SparkSession, data_dir: str, step: int = HOUR, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample each sensor's temperature to a regular grid, interpolating linearly across gaps of up to ``max_gap``.

    Only the first and last reading of a step can be adjacent to a grid timestamp, so
    all other readings are dropped before the first shuffle.
    """
    step_bounds = (
        read_history(spark, data_dir, CLIMATE)
        .filter(TEMPERATURE.is_plausible())
        .groupBy("sensor_id", period_index("event_time", step).alias("step"))
        .agg(
            F.expr(
                "max(struct(-unix_micros(event_time) AS earliness, temperature)) AS opening"
            ),
            F.expr(
                "max(struct(unix_micros(event_time) AS time, temperature)) AS closing"
            ),
        )
    )
    previous_reading = F.lag(
        F.expr("struct(step, closing.time, closing.temperature)")
    ).over(Window.partitionBy("sensor_id").orderBy("step"))
    intervals = step_bounds.withColumns(
        {
            "before": previous_reading,
            "after": F.expr("struct(-opening.earliness AS time, opening.temperature)"),
        }
    ).withColumn("span", F.expr("after.time - before.time"))
    interpolated = "before.temperature + (after.temperature - before.temperature) * ((grid - before.time) / span)"
    return (
        intervals.withColumn(
            "grid",
            F.expr(
                f"explode(sequence(if(span <= {max_gap}, before.step + 1, step), step))"
            ),
        )
        .withColumn("grid", F.col("grid") * step)
        .filter(f"grid = after.time OR span <= {max_gap}")
        .selectExpr(
            "sensor_id",
            "timestamp_micros(grid) AS grid_time",
            f"if(grid = after.time, after.temperature, {interpolated}) AS temperature",
            f"if(grid = after.time, 0, span) / {SECOND} AS span_seconds",
        )
    )


def chart_points(
    spark: SparkSession, data_dir: str, bucket_width: int = 6 * HOUR
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum reading per time bucket, preserving the chart's shape."""

    def downsample(points: DataFrame) -> DataFrame:
        return points.groupBy(
            "sensor_id", period_start("event_time", bucket_width).alias("bucket_start")
        ).agg(
            F.expr("count(*) AS points"),
            F.expr("min_by(temperature, event_time) AS first_value"),
            F.expr("max_by(temperature, event_time) AS last_value"),
            F.expr("min(temperature) AS min_value"),
            F.expr("min_by(event_time, struct(temperature, event_time)) AS min_time"),
            F.expr("max(temperature) AS max_value"),
            F.expr("min_by(event_time, struct(-temperature, event_time)) AS max_time"),
        )

    return Series.of(read_history(spark, data_dir, CLIMATE), TEMPERATURE).transform(
        downsample
    )


def smooth_co2_series(
    spark: SparkSession, data_dir: str, half_life: int = HOUR
) -> DataFrame:
    """Add an exponential moving average to each CO2 reading, decayed by elapsed time to handle irregular intervals."""
    return Series.of(read_history(spark, data_dir, GAS), CO2).with_fading_mean(
        "co2", half_life
    )


def sample_readings_per_sensor(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` readings uniformly from each thermometer, with inverse-probability weights.

    Readings are selected in the order of a seeded hash, so the sample does not depend on
    row order, file layout or task retries.
    """
    sample_order = [
        F.xxhash64(F.lit(seed).cast("bigint"), "sensor_id", "event_time"),
        "event_time",
    ]

    def sample_points(points: DataFrame) -> DataFrame:
        counts = points.groupBy("sensor_id").agg(
            F.count("temperature").alias("sensor_points")
        )
        return (
            top_n_per_group(points, ["sensor_id"], sample_order, size)
            .drop("position")
            .join(counts, "sensor_id")
        )

    sampled = Series.of(read_history(spark, data_dir, CLIMATE), TEMPERATURE).transform(
        sample_points
    )
    return sampled.withColumn(
        "weight", F.expr(f"sensor_points / least(sensor_points, {size})")
    )
