"""Detect anomalies in streaming readings using a per-sensor model of temperature and humidity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, HUMIDITY, TEMPERATURE
from furrow.functions.clock import utc_midnight
from furrow.operators.joins import Lookup
from furrow.sources.batch_tables import SnapshotTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.tables import MESSAGE_KEY, read_history
from furrow.streaming.feeds import create_archive_feed
from furrow.streaming.sinks import AVAILABLE_NOW, Trigger, await_all, start_table_sink

MIN_TRAINING_ROWS = 30

# Above this the two measures are effectively collinear, so any reading off the line would get an inflated score.
MAX_CORRELATION = 0.9999

_SCORES_TABLE = "climate_scores"


def fit_climate_models(history: DataFrame) -> DataFrame:
    """Fit a bivariate normal distribution per sensor: means, standard deviations and the correlation ``r``."""
    return (
        history.filter(_is_plausible_pair())
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS training_rows"),
            F.expr("avg(temperature) AS temperature_mean"),
            F.expr("avg(humidity) AS humidity_mean"),
            F.expr("stddev_samp(temperature) AS temperature_stddev"),
            F.expr("stddev_samp(humidity) AS humidity_stddev"),
            F.expr("covar_samp(temperature, humidity) AS covariance"),
            F.expr(
                "min(temperature) < max(temperature) AND min(humidity) < max(humidity) AS both_vary"
            ),
        )
        .withColumn(
            "r", F.expr("try_divide(covariance, temperature_stddev * humidity_stddev)")
        )
        .filter(
            f"training_rows >= {MIN_TRAINING_ROWS} AND both_vary AND abs(r) < {MAX_CORRELATION}"
        )
        .drop("covariance", "both_vary")
    )


def score_readings(
    readings: DataFrame, models: Lookup, threshold: float = 16.0
) -> DataFrame:
    """Add ``score`` (the squared Mahalanobis distance) and an ``anomalous`` flag.

    Both are null if the sensor has no model or either measure is implausible.
    """
    x = "((temperature - temperature_mean) / temperature_stddev)"
    y = "((humidity - humidity_mean) / humidity_stddev)"
    score = F.when(
        _is_plausible_pair(),
        F.expr(f"({x} * {x} - 2 * r * {x} * {y} + {y} * {y}) / (1 - r * r)"),
    )
    scored = models.attach(readings).select(*readings.columns, score.alias("score"))
    return scored.withColumn("anomalous", F.col("score") > threshold)


def climate_models_table(spark: SparkSession, base: str) -> SnapshotTable:
    schema = (
        "sensor_id string, training_rows bigint, temperature_mean double, humidity_mean double,"
        " temperature_stddev double, humidity_stddev double, r double"
    )
    return SnapshotTable(spark, table_path(base, "climate_models"), schema)


def read_climate_scores(spark: SparkSession, base: str) -> DataFrame:
    schema = (
        "msg_partition bigint, msg_offset bigint, sensor_id string, event_time timestamp,"
        " score double, anomalous boolean"
    )
    return spark.read.schema(schema).parquet(table_path(base, _SCORES_TABLE))


def start_climate_scoring(
    readings: DataFrame, history: DataFrame, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Write a score for every reading. The models are fitted on the first run and reused across restarts."""
    models_table = climate_models_table(readings.sparkSession, base)
    models_table.create(fit_climate_models(history))
    model_lookup = Lookup(models_table.read(), "sensor_id").expecting(
        lambda: history, "sensor_id"
    )
    scored = score_readings(
        readings.select(*MESSAGE_KEY, *CLIMATE.reading_columns), model_lookup
    )
    return start_table_sink(
        scored.drop(*CLIMATE.measure_names), table_path(base, _SCORES_TABLE), trigger
    )


def stream_climate_anomalies(
    spark: SparkSession,
    data_dir: str,
    train_before: str = "2025-04-11",
    base: str | None = None,
) -> DataFrame:
    """Fit the models on historical data and save them, then score every reading in the temperature stream."""
    base = base or create_scratch_dir(spark)
    history = read_history(spark, data_dir, CLIMATE).filter(
        F.col("event_time") < utc_midnight(train_before)
    )
    await_all(
        [
            start_climate_scoring(
                create_archive_feed(spark, data_dir).readings(CLIMATE), history, base
            )
        ]
    )
    return read_climate_scores(spark, base)


def _is_plausible_pair() -> Column:
    return TEMPERATURE.is_plausible() & HUMIDITY.is_plausible()
