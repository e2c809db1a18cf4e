"""Encode typed readings as messages for their topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.families import FAMILIES
from furrow.functions import wire

# Failure reasons for readings that cannot be published.
INVALID_TOPIC = "invalid_topic"
NULL_FIELD = "null_field"

# Queued readings store their family's measures in these columns, by position.
MEASURE_SLOTS = ("first_measure", "second_measure")


def _failure_reason() -> Column:
    reason = F.lit(INVALID_TOPIC)
    for family in FAMILIES:
        required_cols = ["wire_id", *MEASURE_SLOTS[: len(family.measures)], "read_time"]
        has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
        reason = F.when(
            F.col("topic") == family.topic, F.when(has_nulls, NULL_FIELD)
        ).otherwise(reason)
    return reason


def get_unpublishable_readings(readings_df: DataFrame) -> DataFrame:
    """Return the readings that ``encode_readings`` rejects, with the reason in ``failure``."""
    return readings_df.withColumn("failure", _failure_reason()).filter(
        "failure IS NOT NULL"
    )


def encode_readings(readings_df: DataFrame) -> DataFrame:
    """Encode valid readings as ``topic, msg_key, payload, record_time`` messages, keyed by sender."""
    formatted_measures = [
        F.when(
            F.col("topic").isin(
                [family.topic for family in FAMILIES if len(family.measures) > position]
            ),
            wire.format_number(F.col(measure_col)),
        )
        for position, measure_col in enumerate(MEASURE_SLOTS)
    ]
    payload = F.concat_ws(
        ",", "wire_id", *formatted_measures, wire.format_time(F.col("read_time"))
    )
    return readings_df.filter(_failure_reason().isNull()).select(
        "topic",
        F.col("wire_id").alias("msg_key"),
        payload.cast("binary").alias("payload"),
        F.col("read_time").alias("record_time"),
    )
