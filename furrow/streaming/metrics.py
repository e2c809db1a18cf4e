"""Stateful windowed averages, with a watermark that finalizes old windows and evicts their state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, CO2, FAMILIES, GAS, MEASURE_NAMES, Family
from furrow.operators.joins import union_by_name
from furrow.operators.windows import ALLOWED_LATENESS, WINDOW_LENGTH, watermarked_means
from furrow.sources.batch_tables import AppendTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.streaming.feeds import (
    Feed,
    create_archive_feed,
    replay_deliveries,
    run_per_family_in_parallel,
)
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_console_sink,
    start_table_sink,
    start_update_log_sink,
)

_CLOSED_SCHEMA = "measure string, sensor_id string, window_start timestamp, window_end timestamp, readings bigint, avg_value double"


def measure_means(
    readings: DataFrame,
    measures: Sequence[str],
    length: str = WINDOW_LENGTH,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Return a stream of means per ``measure``, sensor and window, aggregated across micro-batches.

    Readings with a null in any of the measures are dropped; a family's measures share
    one pass and one state row. In append mode a window is emitted once, when the
    watermark passes its end. Spark filters late readings using the previous batch's
    watermark, so a window still accepts readings in the batch that closes it.
    """
    non_null_readings = readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in measures)
    )
    means = watermarked_means(non_null_readings, measures, length, lateness)
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, avg_{name} AS avg_value)" for name in measures
    )
    return means.selectExpr("*", f"inline(array({measure_structs}))").select(
        "measure", "sensor_id", "window_start", "window_end", "readings", "avg_value"
    )


def start_closed_means(
    readings: DataFrame,
    measures: Sequence[str],
    base: str,
    length: str = WINDOW_LENGTH,
    lateness: str = ALLOWED_LATENESS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each window of ``measure_means`` once it closes. Open windows are checkpointed and survive restarts."""
    return start_table_sink(
        measure_means(readings, measures, length, lateness),
        _closed_means_path(base, measures),
        trigger,
    )


def read_closed_means(
    spark: SparkSession, base: str, measures: Sequence[str]
) -> DataFrame:
    return spark.read.schema(_CLOSED_SCHEMA).parquet(_closed_means_path(base, measures))


def _closed_means_path(base: str, measures: Sequence[str]) -> str:
    return table_path(base, "_".join([*measures, "means"]))


def updates_table(spark: SparkSession, base: str, measure: str) -> AppendTable:
    schema = f"batch_no int, sensor_id string, window_start timestamp, readings bigint, avg_{measure} double"
    return AppendTable(spark, table_path(base, f"{measure}_updates"), schema)


def start_mean_updates(
    readings: DataFrame,
    measure: str,
    base: str,
    length: str = WINDOW_LENGTH,
    lateness: str = ALLOWED_LATENESS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Log a window's running mean after every batch that updates it, without waiting for the window to close."""
    table = updates_table(readings.sparkSession, base, measure)
    latest_batch_no = F.max("batch_no").alias("batch_no")
    means = watermarked_means(
        readings, [measure], length, lateness, extra=[latest_batch_no]
    )
    return start_update_log_sink(means.drop("window_end"), table, trigger)


def start_co2_console(
    readings: DataFrame,
    checkpoint: str,
    output_mode: str = "complete",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Print the hourly CO2 mean across all sensors after every trigger.

    Complete mode emits all windows and never drops late readings. Update mode emits
    updated windows and append mode closed ones; both apply the watermark.
    """
    plausible_readings = readings.filter(CO2.is_plausible())
    if output_mode != "complete":
        plausible_readings = plausible_readings.withWatermark(
            "event_time", ALLOWED_LATENESS
        )
    by_window = plausible_readings.groupBy(F.window("event_time", WINDOW_LENGTH))
    hourly_totals = by_window.agg(
        F.count("*").alias("readings"), F.sum("co2").alias("total")
    )
    return start_console_sink(
        _hourly_co2(hourly_totals), checkpoint, output_mode, trigger
    )


def _hourly_co2(hourly_totals: DataFrame) -> DataFrame:
    window_bounds = ["window.start AS window_start", "window.end AS window_end"]
    return hourly_totals.selectExpr(
        *window_bounds, "readings", "total / readings AS avg_co2"
    )


def stream_metric_agg(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURE_NAMES,
    length: str = WINDOW_LENGTH,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Replay the retained deliveries and return the mean per sensor and measure for every closed window."""
    if not measures or not set(measures) <= set(MEASURE_NAMES):
        raise ValueError(f"measures must be some of {MEASURE_NAMES}, not {measures}")
    base = create_scratch_dir(spark)

    def get_requested_measures(family: Family) -> list[str]:
        return [name for name in family.measure_names if name in measures]

    def compute_closed_means(family: Family) -> DataFrame:
        def start_query(feed: Feed, trigger: Trigger) -> StreamingQuery:
            return start_closed_means(
                feed.readings(family),
                get_requested_measures(family),
                base,
                length,
                lateness,
                trigger,
            )

        replay_deliveries(spark, data_dir, family, start_query, flush=True)
        return read_closed_means(spark, base, get_requested_measures(family))

    return union_by_name(
        run_per_family_in_parallel(
            compute_closed_means, list(filter(get_requested_measures, FAMILIES))
        )
    )


def stream_metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained deliveries and return every update to each sensor's running hourly mean humidity."""
    base = create_scratch_dir(spark)

    def start_query(feed: Feed, trigger: Trigger) -> StreamingQuery:
        return start_mean_updates(
            feed.readings(CLIMATE), "humidity", base, trigger=trigger
        )

    replay_deliveries(spark, data_dir, CLIMATE, start_query)
    return updates_table(spark, base, "humidity").read()


def console_sink(
    spark: SparkSession, data_dir: str, output_mode: str = "complete"
) -> DataFrame:
    """Stream the hourly CO2 mean across all sensors to the console, and return the windows left in state.

    State holds all windows in complete mode and only open ones otherwise. The console sink
    persists nothing, so each window's count and sum are read from the state store.
    """
    checkpoint = table_path(create_scratch_dir(spark), "co2_console_chk")
    await_all(
        [
            start_co2_console(
                create_archive_feed(spark, data_dir).readings(GAS),
                checkpoint,
                output_mode,
            )
        ]
    )
    state = spark.read.load(checkpoint, "statestore").select("key.*", "value.*")
    return _hourly_co2(state.toDF("window", "readings", "total"))
