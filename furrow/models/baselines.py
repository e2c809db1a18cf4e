"""Per-sensor baselines, distribution shift metrics and calibration offsets."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, MEASURES, TEMPERATURE
from furrow.functions.clock import utc_midnight
from furrow.functions.numeric import clamp, is_finite
from furrow.limits import MAX_GROUP_ROWS
from furrow.operators.joins import Lookup, join_aggregates, union_by_name
from furrow.operators.ranking import with_running_sums
from furrow.operators.series import hourly_means
from furrow.operators.skew import (
    aggregate_with_range_partitioning,
    materialize_with_bounded_splits,
)
from furrow.sources.files import checkpoint_reliably, materialize
from furrow.sources.retained import read_retained_readings
from furrow.sources.tables import read_all_history, read_history

_ITERATIONS_PER_CHECKPOINT = 4


def sigma_clipped_baselines(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each sensor's mean and standard deviation, iteratively removing outliers until none remain.

    Readings are first aggregated to counts per distinct value, so nearly every sensor fits
    in a single task. The remaining sensors are clipped by iterative aggregation. In both cases,
    each iteration rescales by the largest remaining value so that squaring cannot overflow.
    """
    histogram = materialize(
        read_history(spark, data_dir, CLIMATE)
        .where(is_finite("temperature"))
        .groupBy("sensor_id", F.col("temperature").alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    large_groups = checkpoint_reliably(
        histogram.groupBy("sensor_id")
        .count()
        .where(f"count > {MAX_GROUP_ROWS.of(spark)}")
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(histogram, num_stddevs)
    flagged = Lookup(large_groups, "sensor_id").attach(histogram)
    return _clip_in_tasks(flagged.where("count IS NULL"), num_stddevs).union(
        _clip_by_aggregation(
            materialize(flagged.where("count IS NOT NULL")), num_stddevs
        )
    )


def _clip_in_tasks(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    def sigma_clip(values: np.ndarray, weights: np.ndarray) -> tuple:
        total_count, iterations = weights.sum(), 0
        while len(values) > 1:
            inlier_count = weights.sum()
            scale = np.ldexp(0.5, np.frexp(np.abs(values).max())[1])
            scaled = values / scale
            mean = scaled @ weights / inlier_count
            stddev = np.sqrt((scaled - mean) ** 2 @ weights / (inlier_count - 1))
            is_inlier = np.abs(scaled - mean) <= num_stddevs * stddev
            if is_inlier.all():
                return (
                    total_count,
                    inlier_count,
                    iterations,
                    mean * scale,
                    stddev * scale,
                )
            values = values[is_inlier]
            weights = weights[is_inlier]
            iterations = iterations + 1
        return total_count, weights[0], iterations, values[0], 0.0

    @F.pandas_udf(
        "readings bigint, kept bigint, rounds int, clipped_mean double, clipped_stddev double"
    )
    def compute_baselines(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, values, weights))

    bins = histogram.groupBy("sensor_id").agg(
        F.expr("sort_array(collect_list(struct(value, weight))) AS bins")
    )
    return bins.withColumn(
        "baseline", compute_baselines("bins.value", "bins.weight")
    ).select("sensor_id", "baseline.*")


def _clip_by_aggregation(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip by repeatedly narrowing each unconverged sensor's bounds and aggregating the values within them."""
    remaining, states = histogram, []
    for iteration in count():
        state = checkpoint_reliably(
            _compute_weighted_moments(remaining).withColumn("rounds", F.lit(iteration))
        )
        states.append(state)
        max_deviation = "greatest(mean - low / unit, high / unit - mean)"
        unconverged = state.where(
            f"low < high AND {max_deviation} > {num_stddevs} * stddev"
        )
        if unconverged.isEmpty():
            break
        is_inlier = f"value >= low AND value <= high AND abs(value / unit - mean) <= {num_stddevs} * stddev"
        remaining = (
            Lookup(unconverged, "sensor_id").attach(histogram, "inner").where(is_inlier)
        )

    return (
        union_by_name(states)
        .groupBy("sensor_id")
        .agg(
            F.expr("max(kept) AS readings"),
            F.expr("min(kept) AS kept"),
            F.expr("max(rounds) AS rounds"),
            F.expr("max_by(mean * unit, rounds) AS clipped_mean"),
            F.expr("max_by(stddev * unit, rounds) AS clipped_stddev"),
        )
    )


def _compute_weighted_moments(histogram: DataFrame) -> DataFrame:
    """Compute per-sensor ``kept``, ``low``, ``high``, and ``mean`` and ``stddev`` divided by ``unit``, a power of two.

    Spark's numerically stable variance does not support weights, so it is computed per group of
    equal weight and magnitude and then pooled. For n readings there are at most sqrt(2n) distinct weights.
    """
    sensor_window = "OVER (PARTITION BY sensor_id)"
    return (
        histogram.withColumn(
            "magnitude", F.pow(2, clamp(F.floor(F.log2(F.abs("value"))), -1022, 1023))
        )
        .groupBy("sensor_id", "weight", "magnitude")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("avg(value / magnitude) AS centre"),
            F.expr("var_pop(value / magnitude) AS variance"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .withColumn("unit", F.expr(f"max(magnitude) {sensor_window}"))
        .withColumn("ratio", F.expr("magnitude / unit"))
        .withColumn(
            "mean",
            F.expr(f"sum(n * centre * ratio) {sensor_window} / sum(n) {sensor_window}"),
        )
        .groupBy("sensor_id", "unit", "mean")
        .agg(
            F.expr("sum(n) AS kept"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
            F.expr(
                "sum(n * (variance * ratio * ratio + pow(centre * ratio - mean, 2))) AS squares"
            ),
        )
        .withColumn("stddev", F.expr("if(low = high, 0, sqrt(squares / (kept - 1)))"))
    )


def measure_distribution_shift(
    spark: SparkSession, data_dir: str, stored_before: str = "2025-04-11"
) -> DataFrame:
    """Measure the drift between each sensor's stored and live values, to detect when models need refitting.

    Only plausible values are compared. ``max_share_gap`` is the Kolmogorov-Smirnov distance and
    ``shift_distance`` is the earth mover's distance. These and ``mean_shift`` are null if either sample is empty.
    """
    stored = read_all_history(spark, data_dir).where(
        F.col("event_time") < utc_midnight(stored_before)
    )
    measure_cols = [measure.if_plausible().alias(measure.name) for measure in MEASURES]
    sources = enumerate([stored, read_retained_readings(spark, data_dir)])
    readings = materialize_with_bounded_splits(
        union_by_name(
            df.select("sensor_id", F.lit(is_live).alias("is_live"), *measure_cols)
            for is_live, df in sources
        )
    )
    group_keys = ["measure", "sensor_id", "value"]
    counts = (
        readings.unpivot(["sensor_id", "is_live"], None, "measure", "value")
        .where("value IS NOT NULL")
        .selectExpr(*group_keys, "1L - is_live AS stored", "bigint(is_live) AS live")
    )
    totals = [F.sum(source).alias(source) for source in ("stored", "live")]
    histogram = aggregate_with_range_partitioning(
        counts, group_keys, lambda df: df.groupBy(group_keys).agg(*totals)
    )
    # Summation by parts gives the area between the two empirical CDFs without needing adjacent rows.
    gap_template = "abs(try_divide(running_stored - {}, total_stored) - try_divide(running_live - {}, total_live))"
    gap_after = gap_template.format(0, 0)
    gap_before = gap_template.format("stored", "live")
    cumulative_counts = with_running_sums(
        histogram,
        ["measure", "sensor_id"],
        F.col("value"),
        "stored",
        "live",
        already_in_ranges=True,
    )
    return cumulative_counts.groupBy("measure", "sensor_id").agg(
        F.expr("sum(stored) AS stored_values"),
        F.expr("sum(live) AS live_values"),
        F.expr(f"max({gap_after}) AS max_share_gap"),
        F.expr(f"sum(value * ({gap_before} - {gap_after})) AS shift_distance"),
        F.expr(
            "try_divide(sum(value * live), sum(live)) - try_divide(sum(value * stored), sum(stored)) AS mean_shift"
        ),
    )


def calibration_offsets(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each temperature sensor's constant bias jointly with its zone's true hourly temperature.

    Sensors report in different hours, so comparing their means directly would confound sensor bias
    with the weather. Instead, zone temperatures and sensor offsets are fitted alternately.

    Each iteration sets an offset to the sensor's mean residual from the zone mean, plus the mean
    offset of its cohorts (the sensors reporting in the same zone and hour). Only the second term
    changes, and it depends on cohort membership rather than on the readings. The iterations
    therefore run on one weighted hour per distinct cohort instead of on all observations.
    """
    zone_hour_keys = ["zone_code", "hour"]
    readings = read_history(spark, data_dir, CLIMATE).where("zone_code IS NOT NULL")
    means = materialize(hourly_means(readings, TEMPERATURE, "zone_code", "sensor_id"))
    # Identify each cohort by two independent hashes of its sensor ids, regardless of row order.
    cohort_hashes = [
        F.expr(f"bit_xor(xxhash64({seed}, sensor_id)) AS company_{seed}")
        for seed in (1, 2)
    ]
    zone_hours = (
        means.groupBy(zone_hour_keys)
        .agg(
            F.expr("avg(temperature) AS level"),
            F.expr("count(*) AS sensors"),
            *cohort_hashes,
        )
        .where("sensors >= 2")
    )
    residuals = (
        join_aggregates(means, zone_hours, zone_hour_keys)
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("avg(temperature - level) AS excess"),
        )
    )
    cohorts = zone_hours.groupBy("zone_code", "company_1", "company_2").agg(
        F.expr("min(hour) AS hour"), F.expr("count(*) AS weight")
    )
    cohort_members = materialize(
        means.join(cohorts, zone_hour_keys)
        .join(residuals, "sensor_id")
        .select(*zone_hour_keys, "weight", *residuals.columns)
    )

    def estimate_offsets(members: DataFrame) -> DataFrame:
        offset_expr = (
            "excess + sum(weight * company_offset) / observations AS offset_degrees"
        )
        return (
            members.groupBy(residuals.columns).agg(F.expr(offset_expr)).drop("excess")
        )

    offsets = estimate_offsets(cohort_members.withColumn("company_offset", F.lit(0.0)))
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            offsets = checkpoint_reliably(offsets)
        member_offsets = cohort_members.join(offsets.drop("observations"), "sensor_id")
        cohort_offsets = member_offsets.groupBy(zone_hour_keys).agg(
            F.expr("avg(offset_degrees) AS company_offset")
        )
        offsets = estimate_offsets(
            join_aggregates(cohort_members, cohort_offsets, zone_hour_keys)
        )
    return offsets
