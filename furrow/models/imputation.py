"""Impute missing or implausible humidity readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, HUMIDITY, TEMPERATURE
from furrow.functions.clock import DAY, utc_midnight, period_index
from furrow.functions.numeric import clamp
from furrow.models.fitting import TEST_START_DATE, fit_linear, print_error_metrics
from furrow.operators.joins import Lookup
from furrow.sources.files import checkpoint_reliably, materialize
from furrow.sources.tables import read_history

# Weight of the prior, in readings, when shrinking per-sensor estimates towards the fleet-wide estimates.
PRIOR_READINGS = 20


def impute_humidity(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Estimate humidity for every reading from ``test_from`` onwards, training only on earlier readings.

    Each sensor has its own humidity level and temperature slope; sensors with no training
    data fall back to the fleet-wide values. A linear model then adjusts for the day's
    weather and the time of day.
    """
    is_test = F.col("event_time") >= utc_midnight(test_from)
    readings_df = materialize(
        read_history(spark, data_dir, CLIMATE)
        .filter(TEMPERATURE.is_plausible())
        .groupBy("sensor_id", "event_time")
        .agg(
            F.max("temperature").alias("temperature"),
            F.max(HUMIDITY.if_plausible()).alias("humidity"),
        )
    ).withColumns(
        {
            "day": period_index("event_time", DAY),
            "label": F.when(~is_test, F.col("humidity")),
        }
    )

    phase = f"pmod(unix_micros(event_time), {DAY}) * 2 * pi() / {DAY}"
    feature_exprs = {
        "own_estimate": F.expr("level + slope * (temperature - usual_temperature)"),
        "swing": F.expr("temperature - day_mean"),
        "weather": F.expr("day_mean - usual_temperature"),
        "time_sin": F.expr(f"sin({phase})"),
        "time_cos": F.expr(f"cos({phase})"),
    }
    # A large fleet's lookup is too big to broadcast. Only hot keys are then replicated, and all passes reuse one join.
    daily_lookup = Lookup(
        _build_sensor_day_features(readings_df), "sensor_id", "day"
    ).expecting(lambda: readings_df, "sensor_id")
    features_df = materialize(daily_lookup.attach(readings_df)).withColumns(
        feature_exprs
    )
    prediction = fit_linear(
        features_df.filter("label IS NOT NULL"),
        list(feature_exprs),
        "label",
        fallback=F.col("own_estimate"),
    )
    scored_df = features_df.filter(is_test).withColumn(
        "predicted_humidity", clamp(prediction, HUMIDITY.low, HUMIDITY.high)
    )
    print_error_metrics(
        "Humidity estimate",
        scored_df,
        model_mae="avg(abs(predicted_humidity - humidity))",
        sensor_mean_mae="avg(abs(training_mean - humidity))",
    )
    return scored_df.select(*CLIMATE.reading_columns, "predicted_humidity")


def _build_sensor_day_features(readings_df: DataFrame) -> DataFrame:
    """Return one row per sensor and day with the daily mean temperature and the sensor's training statistics."""
    sum_terms = {
        "n": "1",
        "t": "temperature",
        "h": "label",
        "tt": "temperature * temperature",
        "th": "temperature * label",
    }
    sensor_window = "OVER (PARTITION BY sensor_id)"
    daily_df = checkpoint_reliably(
        readings_df.groupBy("sensor_id", "day")
        .agg(
            F.expr("avg(temperature) AS day_mean"),
            *(
                F.expr(f"sum(if(label IS NULL, 0, {term})) AS {name}")
                for name, term in sum_terms.items()
            ),
        )
        .selectExpr(
            "sensor_id",
            "day",
            "day_mean",
            f"avg(day_mean) {sensor_window} AS overall_mean",
            f"day = min(day) {sensor_window} AS is_first_day",
            *(f"sum({name}) {sensor_window} AS {name}" for name in sum_terms),
        )
        .selectExpr(
            "*",
            "tt - t * t / greatest(n, 1) AS squares",
            "th - t * h / greatest(n, 1) AS products",
        )
    )
    fleet_stats = (
        daily_df.filter("is_first_day")
        .selectExpr(
            f"coalesce(try_divide(sum(h), sum(n)), {(HUMIDITY.low + HUMIDITY.high) / 2}) AS level",
            "coalesce(sum(products) / (sum(squares) + 1), 0) AS slope",
            "coalesce(try_divide(sum(squares), sum(n)), 0) + 1 AS variance",
        )
        .first()
    )
    prior_sum_squares = PRIOR_READINGS * fleet_stats.variance
    return daily_df.select(
        "sensor_id",
        "day",
        "day_mean",
        F.expr("if(n > 0, t / n, overall_mean) AS usual_temperature"),
        F.coalesce(F.expr("try_divide(h, n)"), F.lit(fleet_stats.level)).alias(
            "training_mean"
        ),
        (
            (F.col("h") + PRIOR_READINGS * fleet_stats.level)
            / (F.col("n") + PRIOR_READINGS)
        ).alias("level"),
        (
            (F.col("products") + prior_sum_squares * fleet_stats.slope)
            / (F.col("squares") + prior_sum_squares)
        ).alias("slope"),
    )
