"""Parse and validate raw messages into typed readings. All functions support batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.families import Family
from furrow.functions import wire
from furrow.operators.joins import Lookup

# Validation outcomes, in the order in which the checks are applied.
UNKNOWN_SENSOR = "unknown_sensor"
BAD_ARITY = "bad_arity"
BAD_NUMBER = "bad_number"
BAD_TIMESTAMP = "bad_timestamp"
OK = "ok"

# Placeholder sensor ID for all unknown senders.
UNKNOWN_NAME = "Unknown"
_SENSOR_ID_OR_UNKNOWN = f"coalesce(sensor_id, '{UNKNOWN_NAME}')"


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Add ``payload_text``, the full decoded payload."""
    return messages.withColumn("payload_text", wire.decode(F.col("payload")))


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, the payload split into fields, or null if it has none."""
    return messages.withColumn("fields", wire.fields(wire.decode(F.col("payload"))))


def with_sent_id(messages: DataFrame) -> DataFrame:
    """Add ``sent_id``, the raw sender ID from the payload."""
    return messages.withColumn("sent_id", wire.sent_id(wire.decode(F.col("payload"))))


def resolve_sensor_ids(senders: DataFrame, sensor_lookup: Lookup) -> DataFrame:
    """Add ``known`` and ``sensor_id`` using an exact-match lookup on ``sent_id``."""
    joined = sensor_lookup.attach(senders.withColumn("wire_id", F.col("sent_id"))).drop(
        "wire_id"
    )
    return joined.withColumns(
        {
            "known": F.expr("sensor_id IS NOT NULL"),
            "sensor_id": F.expr(_SENSOR_ID_OR_UNKNOWN),
        }
    )


def validate_messages(
    messages: DataFrame, family: Family, sensor_lookup: Lookup
) -> DataFrame:
    """Add ``outcome``, ``sensor_id``, ``event_time`` and the family's measures to every message.

    Event time and measures are null unless the outcome is ``OK``. Values are not
    range-checked, and malformed payloads never fail the job.
    """
    fields_expr, parse_expr = _build_parse_expressions(family)
    outcome_expr = f"""
        CASE WHEN sensor_id IS NULL THEN '{UNKNOWN_SENSOR}'
             WHEN field_count != {family.field_count} THEN '{BAD_ARITY}'
             WHEN {" OR ".join(f"{name} IS NULL" for name in family.measure_names)} THEN '{BAD_NUMBER}'
             WHEN event_time IS NULL THEN '{BAD_TIMESTAMP}'
             ELSE '{OK}' END AS outcome
    """
    reading_exprs = [
        f"if(outcome = '{OK}', {name}, NULL) AS {name}"
        for name in ("event_time", *family.measure_names)
    ]
    validated = sensor_lookup.attach(
        messages.withColumn("fields", fields_expr).select("*", parse_expr)
    ).selectExpr("*", outcome_expr)
    return validated.selectExpr(
        *messages.columns,
        "outcome",
        f"{_SENSOR_ID_OR_UNKNOWN} AS sensor_id",
        *reading_exprs,
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(f"outcome = '{OK}'")


def parse_valid_readings(
    messages: DataFrame, family: Family, sensor_lookup: Lookup
) -> DataFrame:
    """Return the messages that pass validation, with their envelope and reading columns."""
    return accepted(validate_messages(messages, family, sensor_lookup))


def identify_senders(messages: DataFrame, sensor_lookup: Lookup) -> DataFrame:
    """Add ``sent_id``, ``sensor_id`` and ``known``, validating the sender without parsing the remaining fields.

    A payload with no fields has no sender ID, so it is unknown regardless of the lookup's contents.
    """
    resolved = resolve_sensor_ids(with_sent_id(messages), sensor_lookup)
    has_field = (
        F.expr("sent_id != ''") | wire.fields(wire.decode(F.col("payload"))).isNotNull()
    )
    return resolved.withColumn("known", F.col("known") & has_field)


@cache
def _build_parse_expressions(family: Family) -> tuple[Column, Column]:
    """Return one expression that splits a payload into ``fields`` and another that parses those fields.

    The second is a generator, which blocks predicate pushdown. Each payload is therefore
    parsed once, however many filters the caller applies to the result.
    """
    fields = F.col("fields")
    event_time = (
        wire.parse_time(F.get(fields, family.field_count - 1))
        if family.device_clock
        else F.col("record_time")
    )
    parsed = F.struct(
        F.get(fields, 0).alias("wire_id"),
        F.size(fields).alias("field_count"),
        event_time.alias("event_time"),
        *(
            wire.parse_number(F.get(fields, index)).alias(name)
            for index, name in enumerate(family.measure_names, 1)
        ),
    )
    return wire.fields(wire.decode(F.col("payload"))), F.inline(F.array(parsed))
