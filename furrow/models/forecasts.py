"""Forecast models trained on data before ``test_from`` and scored on data from that date onwards.

Window functions run over each sensor's hourly aggregates, so even the highest-volume
sensor has at most 24 rows per day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import (
    CLIMATE,
    DRY_SOIL_THRESHOLD,
    SOIL,
    SOIL_MOISTURE,
    TEMPERATURE,
)
from furrow.functions.clock import HOUR, utc_midnight, period_index, add_micros
from furrow.models.fitting import (
    TEST_START_DATE,
    fit_linear,
    fit_logistic,
    print_error_metrics,
)
from furrow.operators.series import hourly_means
from furrow.sources.files import materialize
from furrow.sources.tables import read_history

_SENSOR_HOUR_WINDOW = "PARTITION BY sensor_id ORDER BY hour"
_WINDOW_START = f"timestamp_micros(hour * {HOUR}) AS window_start"


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Predict each sensor's hourly mean temperature from the preceding hours.

    The features are the hourly change expected from the sensor's daily seasonality and
    the seasonally adjusted offsets of the last three hours, which distinguish weather
    changes from outliers. A single linear model is fitted for the whole fleet.
    """
    hourly_means_df = hourly_means(
        read_history(spark, data_dir, CLIMATE), TEMPERATURE, "sensor_id"
    )
    features_df = materialize(_build_forecast_features(hourly_means_df))
    is_test = F.col("window_start") >= utc_midnight(test_from)
    feature_cols = [
        "usual_step",
        "offset_1",
        "offset_2",
        "offset_3",
        "newcomer_sin",
        "newcomer_cos",
    ]
    # Clamp the label to limit the influence of outliers on the fit.
    predicted_delta = fit_linear(
        features_df.filter(~is_test),
        feature_cols,
        _clamp_sql("actual - anchor", 4),
        F.col("usual_step"),
    )
    scored_df = features_df.filter(is_test).select(
        "sensor_id",
        "window_start",
        "actual",
        "previous",
        (F.col("anchor") + predicted_delta).alias("predicted"),
    )
    print_error_metrics(
        "Temperature forecast",
        scored_df,
        model_mae="avg(abs(predicted - actual))",
        previous_hour_mae="avg(abs(previous - actual))",
    )
    return scored_df


def _build_forecast_features(hourly_means_df: DataFrame) -> DataFrame:
    """Build features for each hour whose previous hour has data, using only earlier hours.

    Daily seasonality is a sum of Fourier terms, each weighted by its covariance with the
    sensor's history. ``level_n`` is the lag-n reading, seasonally adjusted to the previous
    hour. ``anchor`` is the previous hour's reading, or the median level if that reading
    looks like an outlier.
    """
    history_window = (
        f"OVER ({_SENSOR_HOUR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    fourier_terms = {
        f"{func}_{n}": f"{func}({n} * pmod({{}}, 24) * pi() / 12)"
        for n in (1, 2)
        for func in ("sin", "cos")
    }
    lags = (1, 2, 3)

    def build_seasonal_sql(hour: str) -> str:
        return (
            "("
            + " + ".join(
                f"{name} * {term.format(hour)}" for name, term in fourier_terms.items()
            )
            + ")"
        )

    def build_level_sql(lag_col: str) -> str:
        return f"coalesce({lag_col}.temperature - {build_seasonal_sql(f'{lag_col}.hour')} + {build_seasonal_sql('hour - 1')}, back_1.temperature)"

    return (
        hourly_means_df.selectExpr(
            "*",
            f"count(*) {history_window} < 24 AS newcomer",
            *(
                f"2 * covar_pop(temperature, {term.format('hour')}) {history_window} AS {name}"
                for name, term in fourier_terms.items()
            ),
            *(
                f"lag(struct(hour, temperature), {lag}) OVER ({_SENSOR_HOUR_WINDOW}) AS back_{lag}"
                for lag in lags
            ),
        )
        .filter("back_1.hour = hour - 1")
        .withColumns(
            {name: F.expr(f"if(newcomer, 0, {name})") for name in fourier_terms}
        )
        .selectExpr(
            "*",
            f"{build_seasonal_sql('hour')} - {build_seasonal_sql('hour - 1')} AS usual_step",
            *(f"{build_level_sql(f'back_{lag}')} AS level_{lag}" for lag in lags),
        )
        .withColumn(
            "median",
            F.expr(
                "greatest(least(level_1, level_2), least(greatest(level_1, level_2), level_3))"
            ),
        )
        .withColumn("anchor", F.expr("if(abs(level_1 - median) > 2, median, level_1)"))
        .selectExpr(
            "sensor_id",
            _WINDOW_START,
            "temperature AS actual",
            "back_1.temperature AS previous",
            "anchor",
            "usual_step",
            *(
                f"{_clamp_sql(f'level_{lag} - anchor', 2)} AS offset_{lag}"
                for lag in lags
            ),
            *(
                f"if(newcomer, {fourier_terms[f'{func}_1'].format('hour')}, 0) AS newcomer_{func}"
                for func in ("sin", "cos")
            ),
        )
    )


def predict_dry_soil(
    spark: SparkSession,
    data_dir: str,
    test_from: str = TEST_START_DATE,
    horizon: int = 12,
) -> DataFrame:
    """Predict the probability that currently moist soil reads dry within the next ``horizon`` hours.

    Fits a logistic regression on current moisture, moisture projected from the sensor's
    drying rate, and how often it has read dry before. Training rows whose label window
    overlaps the test period are excluded to prevent leakage.
    """
    hourly_df = (
        read_history(spark, data_dir, SOIL)
        .filter(SOIL_MOISTURE.is_plausible())
        .groupBy("sensor_id", period_index("event_time", HOUR).alias("hour"))
        .agg(F.min("soil_moisture").alias("moisture"))
    )
    cumulative_window = f"OVER ({_SENSOR_HOUR_WINDOW} ROWS UNBOUNDED PRECEDING)"
    horizon_window = f"OVER ({_SENSOR_HOUR_WINDOW} RANGE BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"
    # Larger changes come from watering or outliers, so exclude them from the drying rate.
    is_steady = "before.hour = hour - 1 AND abs(moisture - before.moisture) < 3"
    drying_rate = f"coalesce(avg(if({is_steady}, ln((moisture + 1) / (before.moisture + 1)), NULL)) {cumulative_window}, 0)"
    features_df = materialize(
        hourly_df.selectExpr(
            "*", f"lag(struct(hour, moisture)) OVER ({_SENSOR_HOUR_WINDOW}) AS before"
        )
        .selectExpr(
            "sensor_id",
            _WINDOW_START,
            "moisture",
            f"min(moisture) {horizon_window} < {DRY_SOIL_THRESHOLD} AS turns_dry",
            f"{_clamp_sql(f'moisture - {DRY_SOIL_THRESHOLD}', 12)} AS margin",
            f"{_clamp_sql(f'moisture * exp({horizon} * {drying_rate}) - {DRY_SOIL_THRESHOLD}', 6)} AS projected_margin",
            f"least(avg(int(moisture < {DRY_SOIL_THRESHOLD})) {cumulative_window}, 0.1D) AS dried_before",
        )
        .filter(f"moisture >= {DRY_SOIL_THRESHOLD} AND turns_dry IS NOT NULL")
    )
    train_df = features_df.filter(
        add_micros("window_start", (horizon + 1) * HOUR) <= utc_midnight(test_from)
    )
    fallback = F.expr("1 / (1 + exp(projected_margin))")
    probability = fit_logistic(
        train_df, ["margin", "projected_margin", "dried_before"], "turns_dry", fallback
    )
    scored_df = features_df.filter(
        F.col("window_start") >= utc_midnight(test_from)
    ).select(
        "sensor_id",
        "window_start",
        "moisture",
        "turns_dry",
        probability.alias("probability"),
    )
    print_error_metrics(
        "Dry soil forecast",
        scored_df,
        model_brier="avg(pow(probability - int(turns_dry), 2))",
        constant_brier="var_pop(int(turns_dry))",
    )
    return scored_df


def _clamp_sql(expr: str, bound: float) -> str:
    return f"greatest(-{bound}, least({bound}, {expr}))"
