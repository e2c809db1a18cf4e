"""Batch jobs over retained messages that decode raw topic records into typed readings, and encode readings back.

The first few jobs expose individual validation steps, which helps to debug where a
payload fails.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, GAS, MEASURE_NAMES, SOIL, Family
from furrow.functions import wire
from furrow.operators.encoding import encode_readings
from furrow.operators.validation import (
    identify_senders,
    parse_valid_readings,
    with_fields,
    with_payload_text,
)
from furrow.operators.windows import window_means
from furrow.operators.zones import zone_lookup
from furrow.sources.console import PREVIEW_ROWS, preview
from furrow.sources.files import materialize
from furrow.sources.registry import read_listings
from furrow.sources.retained import read_retained_outcomes, read_retained_readings
from furrow.sources.tables import (
    MESSAGE_KEY,
    union_families,
    read_all_messages,
    read_known_sensors,
    read_messages,
    read_outgoing,
)


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all topics with their payloads decoded as text."""
    return with_payload_text(read_all_messages(spark, data_dir)).select(
        "topic", *MESSAGE_KEY, "payload_text", "record_time"
    )


def filter_known_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from known sensors, even if the rest of the payload is malformed."""
    identified_df = identify_senders(
        read_all_messages(spark, data_dir), read_known_sensors(spark, data_dir)
    )
    return with_payload_text(identified_df.filter("known")).select(
        "topic", *MESSAGE_KEY, "sensor_id", "payload_text"
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payloads into string columns, keeping only those with the expected field count for their topic."""

    def split_payloads(family: Family) -> DataFrame:
        names = [
            "id_text",
            *(f"{name}_text" for name in family.measure_names),
            "time_text",
        ]
        complete_df = with_fields(read_messages(spark, data_dir, family)).filter(
            f"size(fields) = {family.field_count}"
        )
        return complete_df.selectExpr(
            *MESSAGE_KEY,
            *(f"get(fields, {i}) AS {name}" for i, name in enumerate(names)),
        )

    return union_families(split_payloads)


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's measure fields as doubles, regardless of sender. Non-numeric fields become null."""

    def parse_measures(family: Family) -> DataFrame:
        measure_cols = [
            wire.parse_number(_get_field(i)).alias(name)
            for i, name in enumerate(family.measure_names, 1)
        ]
        return with_fields(read_messages(spark, data_dir, family)).select(
            *MESSAGE_KEY, *measure_cols
        )

    return union_families(parse_measures)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's time field as a timestamp, regardless of sender. Invalid times become null."""

    def parse_timestamps(family: Family) -> DataFrame:
        device_time = wire.parse_time(_get_field(family.field_count - 1)).alias(
            "device_time"
        )
        return with_fields(read_messages(spark, data_dir, family)).select(
            *MESSAGE_KEY, device_time
        )

    return union_families(parse_timestamps)


def validate_temperature_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature message's validation outcome and, if valid, its reading timestamped by record time."""
    return _validate_family(spark, data_dir, CLIMATE)


def validate_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CO2 message's validation outcome and, if valid, its reading timestamped by device time."""
    return _validate_family(spark, data_dir, GAS)


def validate_soil_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each soil message's validation outcome and, if valid, its reading timestamped by device time."""
    return _validate_family(spark, data_dir, SOIL)


def common_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings of all families in a common schema. Measures that a topic lacks are null."""
    return read_retained_readings(spark, data_dir).select(
        "topic", "sensor_id", "event_time", *MEASURE_NAMES
    )


def enrich_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join temperature readings to the registry: one row per listing, or null zone columns if unmatched."""
    readings_df = read_retained_readings(spark, data_dir, [CLIMATE]).select(
        CLIMATE.reading_columns
    )
    return zone_lookup(read_listings(spark, data_dir)).attach(readings_df)


def hourly_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean temperature per sensor over all valid messages, including resent duplicates."""
    return window_means(
        read_retained_readings(spark, data_dir, [CLIMATE]), ["temperature"]
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema and the latest hourly means, untruncated, and return the displayed rows."""
    latest_df = (
        hourly_avg_temperature(spark, data_dir)
        .orderBy(F.desc("window_start"), "sensor_id")
        .limit(PREVIEW_ROWS)
    )
    preview_df = materialize(latest_df)
    preview_df.printSchema()
    preview("Newest hourly means", preview_df)
    return preview_df


def drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate temperature readings by payload, using the earliest record time as the event time.

    A resent message has a new record time, so it can only be identified by its payload bytes.
    Deduplication runs first so that each payload is validated only once.
    """
    deduplicated_df = (
        read_messages(spark, data_dir, CLIMATE)
        .groupBy("payload")
        .agg(
            F.min("record_time").alias("record_time"),
            F.max("record_time").alias("last_sent"),
            F.count("*").alias("copies"),
        )
    )
    readings_df = with_payload_text(
        parse_valid_readings(
            deduplicated_df, CLIMATE, read_known_sensors(spark, data_dir)
        )
    )
    return readings_df.select(
        "payload_text",
        "sensor_id",
        "event_time",
        "last_sent",
        *CLIMATE.measure_names,
        "copies",
    )


def replay_repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the temperature readings that were rejected only for the case or padding of their sensor ID."""
    known_sensors = read_known_sensors(spark, data_dir)
    unmatched_df = with_payload_text(
        identify_senders(read_messages(spark, data_dir, CLIMATE), known_sensors).filter(
            "NOT known"
        )
    )
    repaired_payload = F.concat(
        wire.normalize_id(F.col("sent_id")),
        F.expr("substr(payload_text, length(sent_id) + 1)"),
    )
    repaired_df = unmatched_df.select(
        *MESSAGE_KEY,
        "sent_id",
        "record_time",
        repaired_payload.cast("binary").alias("payload"),
    )
    return parse_valid_readings(repaired_df, CLIMATE, known_sensors).select(
        *MESSAGE_KEY, "sent_id", *CLIMATE.reading_columns
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the queued readings to the wire format without publishing them."""
    return with_payload_text(encode_readings(read_outgoing(spark, data_dir))).select(
        "topic", "msg_key", "payload_text"
    )


def _get_field(index: int) -> Column:
    return F.get("fields", index)


def _validate_family(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    return read_retained_outcomes(spark, data_dir, [family]).select(
        *MESSAGE_KEY, "outcome", *family.reading_columns
    )
