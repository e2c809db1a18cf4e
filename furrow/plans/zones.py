"""Zone-level reports that combine readings across sensors and sensor families."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, GAS, MEASURE_NAMES, MEASURES, TEMPERATURE
from furrow.functions.clock import (
    HOUR,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from furrow.operators.joins import union_by_name
from furrow.operators.series import Series
from furrow.operators.zones import zone_memberships
from furrow.plans.messages import common_readings
from furrow.sources.registry import read_listings
from furrow.sources.tables import read_all_history, read_history

# A series whose range is below this threshold is treated as constant, so its correlation is undefined.
_CONSTANT_RANGE_TOLERANCE = 1e-6


def zone_hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly mean of every measure directly from the topics, using plausible values only.

    Readings are pre-aggregated by sensor and hour, so only the aggregates are joined to the registry.
    """
    agg_exprs = [
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in MEASURE_NAMES
        for agg in ("sum", "count")
    ]
    sensor_hourly_df = (
        common_readings(spark, data_dir)
        .withColumns({measure.name: measure.if_plausible() for measure in MEASURES})
        .groupBy("sensor_id", period_start("event_time", HOUR).alias("window_start"))
        .agg(*agg_exprs)
        .filter(" OR ".join(f"count_{name} > 0" for name in MEASURE_NAMES))
    )
    return (
        zone_memberships(read_listings(spark, data_dir))
        .attach(sensor_hourly_df, "inner")
        .groupBy("zone_code", "window_start")
        .agg(
            F.count("*").alias("sensors"),
            *(
                F.expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS avg_{name}")
                for name in MEASURE_NAMES
            ),
        )
    )


def zone_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature statistics at the ``fleet``, ``zone``, ``sensor`` and ``day`` levels.

    The rollup runs on daily aggregates to avoid replicating every reading once per level.
    """
    daily_df = (
        read_history(spark, data_dir, CLIMATE)
        .filter(TEMPERATURE.is_plausible())
        .groupBy("zone_code", "sensor_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
    )
    rollup_df = daily_df.rollup("zone_code", "sensor_id", "event_date").agg(
        F.expr(
            "elt(bit_count(grouping_id()) + 1, 'day', 'sensor', 'zone', 'fleet') AS level"
        ),
        F.expr("sum(readings) AS readings"),
        F.expr("count(DISTINCT sensor_id) AS sensors"),
        F.expr("min(low) AS min_temperature"),
        F.expr("sum(total) / sum(readings) AS avg_temperature"),
        F.expr("max(high) AS max_temperature"),
    )
    return rollup_df.select("level", *rollup_df.drop("level").columns)


def co2_with_latest_climate(
    spark: SparkSession, data_dir: str, max_age: int = HOUR
) -> DataFrame:
    """Left as-of join each stored CO2 reading to its zone's latest climate reading no older than ``max_age``.

    Both inputs are unioned into one time series per zone and the climate readings are
    forward-filled, which avoids a range join.
    """
    join_keys = ["zone_code", "event_time"]
    co2_df = read_history(spark, data_dir, GAS).select(
        "sensor_id", "event_time", "zone_code", "co2"
    )
    # Break timestamp ties by lowest sensor ID, then by highest values, with NaN highest and null lowest.
    climate_df = (
        read_history(spark, data_dir, CLIMATE)
        .filter(TEMPERATURE.is_plausible())
        .selectExpr(
            *join_keys,
            "struct(sensor_id AS climate_sensor_id, event_time AS climate_time, temperature, humidity) AS air",
            "struct(sensor_id, -temperature, NOT isnan(humidity), isnull(humidity), -humidity) AS precedence",
        )
    )
    timeline_df = union_by_name([climate_df, co2_df.select(join_keys)]).filter(
        "zone_code IS NOT NULL"
    )
    latest_climate_df = (
        Series(
            timeline_df,
            "zone_code",
            F.expr("min_by(air, precedence) AS air"),
            F.expr("any(air IS NULL) AS asked"),
        )
        .filled_forward("air")
        .filter(
            F.col("asked")
            & (micros_between("air.climate_time", "event_time") <= max_age)
        )
    )
    return co2_df.join(latest_climate_df, join_keys, "left").select(
        *co2_df.columns, "air.*"
    )


def zone_measure_correlations(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Compute pairwise Pearson correlations of hourly measure means per zone, over hours where both are present."""

    def build_correlation_struct(a: str, b: str) -> Column:
        x = f"if({b} IS NULL, NULL, {a})"
        y = f"if({a} IS NULL, NULL, {b})"
        both_vary = f"least(max({x}) - min({x}), max({y}) - min({y})) >= {_CONSTANT_RANGE_TOLERANCE}"
        pearson_expr = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({x}) * stddev_pop({y}))"
        )
        return F.expr(
            f"struct('{a}' AS measure_a, '{b}' AS measure_b, count({x}) AS hours,"
            f" if({both_vary}, greatest(-1, least(1, {pearson_expr})), NULL) AS correlation)"
        )

    correlation_structs = [
        build_correlation_struct(a, b)
        for a, b in combinations(sorted(MEASURE_NAMES), 2)
    ]
    return (
        read_all_history(spark, data_dir)
        .filter("zone_code IS NOT NULL")
        .groupBy("zone_code", period_index("event_time", HOUR))
        .agg(
            *(F.avg(measure.if_plausible()).alias(measure.name) for measure in MEASURES)
        )
        .groupBy("zone_code")
        .agg(F.array(*correlation_structs).alias("pairs"))
        .select("zone_code", F.inline("pairs"))
        .filter(F.col("hours") >= min_hours)
    )
