"""Mean aggregations over tumbling event-time windows, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.clock import DAY, add_micros

WINDOW_LENGTH = "1 hour"
ALLOWED_LATENESS = "5 minutes"

_TWO_MILLENNIA = 730_485 * DAY


def window_means(
    readings: DataFrame,
    measures: Sequence[str],
    window_length: str = WINDOW_LENGTH,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return ``window_start``, ``window_end``, ``readings``, ``avg_<measure>`` and ``extra`` aggregates per sensor."""
    mean_exprs = [F.avg(name).alias(f"avg_{name}") for name in measures]
    grouped = readings.groupBy(F.window("event_time", window_length), "sensor_id")
    aggregated = grouped.agg(F.count("*").alias("readings"), *mean_exprs, *extra)
    window_bounds = ["window.start AS window_start", "window.end AS window_end"]
    return aggregated.selectExpr("sensor_id", *window_bounds, *aggregated.columns[2:])


def watermarked_means(
    readings: DataFrame,
    measures: Sequence[str],
    window_length: str = WINDOW_LENGTH,
    allowed_lateness: str = ALLOWED_LATENESS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``window_means`` on a stream, with a watermark ``allowed_lateness`` behind the latest event time.

    Spark's watermark starts at 1970, so even the first batch would drop readings from a device
    whose clock was reset to an earlier date. Event times are therefore shifted forward by 2,000 years,
    in whole windows, while in the state store. The offset is only visible in the progress reports.
    """
    offset = F.expr(
        f"{_TWO_MILLENNIA} + pmod(-{_TWO_MILLENNIA}, INTERVAL {window_length} div INTERVAL 1 MICROSECOND)"
    )
    shifted = readings.withColumn(
        "event_time", add_micros("event_time", offset)
    ).withWatermark("event_time", allowed_lateness)
    means = window_means(shifted, measures, window_length, extra)
    return means.withColumns(
        {bound: add_micros(bound, -offset) for bound in ("window_start", "window_end")}
    )
