"""Approximate fleet-wide metrics from mergeable sketches, whose shuffle size is independent of message volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import Family
from furrow.functions.clock import HOUR, period_index, utc_date
from furrow.functions.numeric import is_finite
from furrow.operators.validation import with_sent_id
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.tables import (
    union_families,
    read_all_messages,
    read_history,
    write_table,
)

# HyperLogLog sizes as powers of two; the standard error is about 1.04 / sqrt(2 ** bits).
SENDER_SKETCH_BITS = 14
PAYLOAD_SKETCH_BITS = 17

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000


def approx_distinct_senders(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Estimate the number of distinct sender IDs per hour and over the trailing 24 hours, including that hour.

    One sketch per hour is stored, and both estimates are computed from that table alone.
    """
    # Hash the ID first: the sketch ignores empty strings, which count as IDs here.
    sketch = F.hll_sketch_agg(F.xxhash64("sent_id"), SENDER_SKETCH_BITS)
    sketches = (
        with_sent_id(read_all_messages(spark, data_dir))
        .groupBy(period_index("record_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )
    return senders_from_sketches(
        write_table(
            sketches, table_path(base or create_scratch_dir(spark), "sender_sketches")
        )
    )


def senders_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and trailing 24-hour sender counts from a stored table of ``hour, messages, sketch``."""
    return (
        sketches.withColumn("age", F.expr("explode(sequence(0, 23))"))
        .groupBy(
            F.expr(f"timestamp_micros((hour + age) * {HOUR})").alias("window_start")
        )
        .agg(
            F.expr("sum(if(age = 0, messages, NULL)) AS messages"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(if(age = 0, sketch, NULL))) AS senders"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS senders_24h"),
        )
        .filter("messages IS NOT NULL")
    )


def approx_resend_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily duplicate payload rate per topic, without shuffling the payloads."""
    distinct_count_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(payload), {PAYLOAD_SKETCH_BITS}))"
    )
    return (
        read_all_messages(spark, data_dir)
        .filter("payload IS NOT NULL")
        .groupBy("topic", utc_date("record_time").alias("record_date"))
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"least({distinct_count_expr}, count(*)) AS distinct_payloads"),
        )
        .withColumn("resend_rate", F.expr("1 - distinct_payloads / messages"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily min, max and approximate percentiles of each measure's finite values, for setting thresholds."""

    def read_measure_values(family: Family) -> DataFrame:
        return read_history(spark, data_dir, family).unpivot(
            "event_time", family.measure_names, "measure", "value"
        )

    return (
        union_families(read_measure_values)
        .filter(is_finite("value"))
        .groupBy("measure", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", [0.01, 0.5, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            "measure",
            "event_date",
            "readings",
            "min_value",
            "q[0] AS p01",
            "q[1] AS p50",
            "q[2] AS p99",
            "max_value",
        )
    )
