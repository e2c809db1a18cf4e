"""Rank sensors by maintenance priority and identify each sensor's likely fault.

There are no labelled faults to train on. Instead, a set of symptom metrics is computed
for each sensor and compared with the fleet baseline for each symptom and measure. A
sensor's likely fault is its most anomalous symptom.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import FAMILIES, Family
from furrow.functions import wire
from furrow.functions.clock import DAY, HOUR, MINUTE, micros_between, period_index
from furrow.operators.joins import Lookup, join_aggregates, union_by_name
from furrow.operators.peers import compute_peer_drift
from furrow.operators.ranking import with_running_sums
from furrow.operators.validation import (
    OK,
    UNKNOWN_SENSOR,
    validate_messages,
    with_fields,
)
from furrow.operators.zones import primary_zone_lookup
from furrow.sources.files import checkpoint_reliably, materialize
from furrow.sources.registry import read_listings
from furrow.sources.tables import (
    union_families,
    read_history,
    read_known_sensors,
    read_messages,
)

# Minimum meaningful difference for each symptom. Rates range from 0 to 1,
# ``silent`` is in hours, and the last two are fractions of the measure's plausible range.
SYMPTOM_THRESHOLDS = {
    "malformed_messages": 0.03,
    "implausible_values": 0.01,
    "wrong_clock": 0.1,
    "frozen_value": 0.01,
    "erratic_values": 0.02,
    "dropouts": 0.03,
    "silent": 2.0,
    "offset": 0.003,
    "drift": 0.0003,
}
NEVER_REPORTED = "never_reported"
NO_FAULT = "none"

# Symptoms that apply to the whole device rather than to a single measure.
_DEVICE_SYMPTOMS = ("malformed_messages", "wrong_clock", "dropouts", "silent")
_SERIES_KEYS = ["topic", "measure", "sensor_id"]

# Added to each rate's denominator so that small samples, such as two bad messages out of three, carry little weight.
_SMOOTHING_COUNT = 10
_CLOCK_TOLERANCE = 5 * MINUTE
_RESET_SKEW = 365 * DAY
_FROZEN_HOURS = 6
_ERRATIC_JUMP = 0.03
_MIN_PEER_HOURS = 24


def diagnose_sensor_faults(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return one row per sensor with its ``visit_rank``, ``likely_fault`` and supporting evidence.

    ``severity`` is the sensor's deviation from the fleet median, scaled by the gap between
    the median and the 90th percentile. Below ``threshold`` the fault is ``none``;
    ``other_faults`` lists other symptoms that reach it. ``measure`` is the faulty measure, if
    any. Sensors that never reported have infinite severity. Ties share a rank.
    """
    known_sensors = read_known_sensors(spark, data_dir)
    zone_lookup = primary_zone_lookup(read_listings(spark, data_dir))
    hourly_df = materialize(_aggregate_hourly_evidence(spark, data_dir, known_sensors))
    symptoms_df = materialize(
        union_by_name(
            [
                _detect_sensor_symptoms(hourly_df),
                _detect_peer_symptoms(hourly_df, zone_lookup),
            ]
        )
    )

    baseline_df = symptoms_df.groupBy("measure", "symptom").agg(
        F.percentile_approx("evidence", [0.5, 0.9]).alias("usual")
    )
    min_scale = F.create_map(
        *(F.lit(item) for pair in SYMPTOM_THRESHOLDS.items() for item in pair)
    )[F.col("symptom")]
    severity = F.expr("evidence - usual[0]") / F.greatest(
        F.expr("usual[1] - usual[0]"), min_scale
    )
    scored_df = (
        Lookup(checkpoint_reliably(baseline_df), "measure", "symptom")
        .attach(symptoms_df)
        .withColumn("severity", severity)
    )
    never_reported_df = known_sensors.rows.join(
        symptoms_df, "sensor_id", "left_anti"
    ).selectExpr(
        "sensor_id", f"'{NEVER_REPORTED}' AS symptom", "double('Infinity') AS severity"
    )
    diagnoses_df = (
        union_by_name([scored_df, never_reported_df])
        .groupBy("sensor_id")
        .agg(
            F.expr(
                "max(struct(severity, symptom, topic, measure, evidence, usual[0] AS fleet_median)) AS worst"
            ),
            F.expr(
                f"sort_array(collect_set(if(severity >= {threshold}, symptom, NULL))) AS faults"
            ),
        )
        .selectExpr(
            "sensor_id",
            "worst.topic",
            f"if(worst.symptom IN {_DEVICE_SYMPTOMS}, NULL, worst.measure) AS measure",
            f"if(worst.severity >= {threshold}, worst.symptom, '{NO_FAULT}') AS likely_fault",
            "greatest(0, worst.severity) AS severity",
            "worst.evidence",
            "worst.fleet_median",
            "array_join(array_remove(faults, worst.symptom), ',') AS other_faults",
        )
    )
    ranked_df = zone_lookup.attach(_with_visit_rank(materialize(diagnoses_df)))
    return ranked_df.select(
        "visit_rank", "sensor_id", "zone_code", *diagnoses_df.columns[1:]
    )


def _aggregate_hourly_evidence(
    spark: SparkSession, data_dir: str, known_sensors: Lookup
) -> DataFrame:
    """Aggregate messages and historical readings to one row per measure, sensor and hour.

    ``value`` is normalised by the measure's plausible range so that all measures can share
    thresholds. The device timestamp is parsed separately, since validation may not need it.
    """

    def explode_measures(family: Family) -> Column:
        measure_structs = (
            F.struct(
                F.lit(measure.name).alias("measure"),
                (measure.if_plausible() / (measure.high - measure.low)).alias("value"),
                measure.is_plausible().alias("plausible"),
            )
            for measure in family.measures
        )
        return F.inline(F.array(*measure_structs))

    def read_observations(family: Family) -> DataFrame:
        validated_df = with_fields(
            validate_messages(
                read_messages(spark, data_dir, family), family, known_sensors
            )
        )
        device_time = F.when(
            F.col("outcome") == OK,
            wire.parse_time(F.get("fields", family.field_count - 1)),
        )
        live_df = validated_df.filter(f"outcome != '{UNKNOWN_SENSOR}'").select(
            "sensor_id",
            *family.measure_names,
            period_index("record_time", HOUR).alias("hour"),
            F.expr(f"outcome != '{OK}' AS malformed"),
            (
                F.abs(micros_between("record_time", device_time)) > _CLOCK_TOLERANCE
            ).alias("clock_off"),
        )
        history_df = read_history(spark, data_dir, family).withColumn(
            "hour", period_index("event_time", HOUR)
        )
        return union_by_name([live_df, history_df]).select(
            "sensor_id", "hour", "malformed", "clock_off", explode_measures(family)
        )

    return (
        union_families(read_observations)
        .groupBy(*_SERIES_KEYS, "hour")
        .agg(
            F.expr("count(malformed) AS messages"),
            F.expr("count_if(malformed) AS malformed"),
            F.expr("count_if(clock_off) AS clock_off"),
            F.expr("count(plausible) AS readings"),
            F.expr("count_if(NOT plausible) AS implausible"),
            F.expr("avg(value) AS value"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )


def _detect_sensor_symptoms(hourly_df: DataFrame) -> DataFrame:
    """Compute symptoms from each sensor's own time series, as rows of ``symptom`` and ``evidence``."""
    series_window = f"PARTITION BY {', '.join(_SERIES_KEYS)} ORDER BY hour"
    rolling_window = f"OVER ({series_window} ROWS {_FROZEN_HOURS - 1} PRECEDING)"
    prev_value, next_value = (
        f"{func}(value) OVER ({series_window})" for func in ("lag", "lead")
    )
    latest_hour = hourly_df.filter("messages > 0").agg(F.max("hour")).scalar()
    flagged_df = hourly_df.withColumn(
        "real_hour", _valid_hour_or_null(hourly_df)
    ).selectExpr(
        "*",
        f"count(value) {rolling_window} = {_FROZEN_HOURS} AND min(low) {rolling_window} = max(high) {rolling_window} AS frozen",
        f"greatest(value - greatest({prev_value}, {next_value}), least({prev_value}, {next_value}) - value) > {_ERRATIC_JUMP} AS erratic",
        f"real_hour - lag(real_hour) OVER ({series_window}) - 1 AS gap",
    )
    # Ignore one-hour gaps, which are normal jitter for sensors that report infrequently.
    sensor_stats_df = (
        flagged_df.withColumn("skipped", F.expr("if(gap >= 2, gap, 0)"))
        .groupBy(_SERIES_KEYS)
        .agg(
            F.expr(
                f"sum(malformed) / (sum(messages) + {_SMOOTHING_COUNT}) AS malformed_messages"
            ),
            F.expr(
                f"sum(implausible) / (sum(readings) + {_SMOOTHING_COUNT}) AS implausible_values"
            ),
            F.expr(
                f"sum(clock_off) / (sum(messages) + {_SMOOTHING_COUNT}) AS wrong_clock"
            ),
            F.expr(
                f"count_if(frozen) / (count(*) + {_SMOOTHING_COUNT}) AS frozen_value"
            ),
            F.expr(
                f"count_if(erratic) / (count(*) + {_SMOOTHING_COUNT}) AS erratic_values"
            ),
            F.expr(
                f"sum(skipped) / (sum(skipped) + count(*) + {_SMOOTHING_COUNT}) AS dropouts"
            ),
            F.expr("double(max(real_hour)) AS last_hour"),
        )
    )
    metrics_df = sensor_stats_df.withColumn(
        "silent", F.greatest(latest_hour - F.col("last_hour"), F.lit(0.0))
    ).drop("last_hour")
    return metrics_df.unpivot(_SERIES_KEYS, None, "symptom", "evidence")


def _valid_hour_or_null(hourly_df: DataFrame) -> Column:
    """Return the hour, or null if it is over a year outside the range of trusted timestamps (a clock reset)."""
    is_trusted = (F.col("messages") > 0) | F.col("topic").isin(
        [family.topic for family in FAMILIES if not family.device_clock]
    )
    trusted_range = (
        hourly_df.filter(is_trusted)
        .selectExpr("struct(min(hour) AS first, max(hour) AS last)")
        .scalar()
    )
    clock_skew = F.greatest(
        trusted_range["first"] - F.col("hour"), F.col("hour") - trusted_range["last"]
    )
    return F.when(clock_skew > _RESET_SKEW // HOUR, None).otherwise(F.col("hour"))


def _detect_peer_symptoms(hourly_df: DataFrame, zone_lookup: Lookup) -> DataFrame:
    """Compute offset and drift relative to other sensors with the same zone and measure."""
    hourly_means_df = zone_lookup.attach(
        hourly_df.select(*_SERIES_KEYS, "hour", "value")
    ).dropna()
    drift_df = compute_peer_drift(
        hourly_means_df, ["topic", "measure", "zone_code"], "value"
    ).filter(f"hours >= {_MIN_PEER_HOURS}")
    metrics_df = drift_df.selectExpr(
        *_SERIES_KEYS, "abs(mean_deviation) AS offset", "abs(drift_per_day) AS drift"
    )
    return metrics_df.unpivot(_SERIES_KEYS, None, "symptom", "evidence")


def _with_visit_rank(diagnoses_df: DataFrame) -> DataFrame:
    severity_counts_df = with_running_sums(
        diagnoses_df.groupBy("severity").count(), [], F.desc("severity"), "count"
    )
    return join_aggregates(
        diagnoses_df,
        severity_counts_df.selectExpr(
            "severity", "running_count - count + 1 AS visit_rank"
        ),
        ["severity"],
    )
