"""Audits of topic traffic: sender activity, data quality and completeness."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.families import Family
from furrow.functions import wire
from furrow.operators.validation import (
    BAD_ARITY,
    BAD_NUMBER,
    BAD_TIMESTAMP,
    OK,
    validate_messages,
    resolve_sensor_ids,
    with_fields,
    with_sent_id,
)
from furrow.sources.tables import (
    union_families,
    read_all_messages,
    read_known_sensors,
    read_messages,
)

OFFSETS_PER_BLOCK = 1 << 18


def normalize_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each topic's raw IDs to sensors (or ``Unknown``), with message counts and first/last seen times."""
    senders_df = (
        with_sent_id(read_all_messages(spark, data_dir))
        .groupBy("topic", "sent_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )
    resolved_df = resolve_sensor_ids(senders_df, read_known_sensors(spark, data_dir))
    return resolved_df.select(
        "topic", "sent_id", "sensor_id", "messages", "first_seen", "last_seen"
    )


def sensor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, malformed, resent and out-of-range messages per topic and sensor."""
    known_sensors = read_known_sensors(spark, data_dir)

    def validate_family(family: Family) -> DataFrame:
        is_plausible = reduce(
            and_, (measure.is_plausible() for measure in family.measures)
        )
        accepted_payload = F.expr(f"if(outcome = '{OK}', payload, NULL) AS payload")
        validated_df = validate_messages(
            read_messages(spark, data_dir, family), family, known_sensors
        )
        return validated_df.select(
            "sensor_id", "outcome", is_plausible.alias("plausible"), accepted_payload
        )

    def count_messages_where(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0)) AS {alias}")

    payload_counts_df = (
        union_families(validate_family)
        .groupBy("topic", "sensor_id", "outcome", "plausible", "payload")
        .count()
    )
    return payload_counts_df.groupBy("topic", "sensor_id").agg(
        F.sum("count").alias("messages"),
        count_messages_where(f"outcome = '{OK}'", "accepted"),
        *(
            count_messages_where(f"outcome = '{outcome}'", outcome)
            for outcome in (BAD_ARITY, BAD_NUMBER, BAD_TIMESTAMP)
        ),
        F.expr(f"sum(if(outcome = '{OK}', count - 1, 0)) AS resends"),
        count_messages_where("NOT plausible", "out_of_range"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field types by topic, field count and position to detect firmware format changes."""
    field = F.col("field")
    fields_df = (
        with_fields(read_all_messages(spark, data_dir))
        .selectExpr("topic", "size(fields) AS field_count", "fields")
        .selectExpr(
            "topic", "field_count", "posexplode_outer(fields) AS (index, field)"
        )
        .filter("index IS NOT NULL")
    )
    field_type = (
        F.when(field == "", "empty")
        .when(field.contains(":") & wire.parse_time(field).isNotNull(), "time")
        .when(wire.is_number(field), "number")
        .otherwise("other")
    )
    return (
        fields_df.withColumn("kind", field_type)
        .groupBy("topic", "field_count", F.expr("index + 1").alias("field_no"))
        .agg(
            F.count("*").alias("messages"),
            *(
                F.expr(f"count_if(kind = '{name}') AS {name}_fields")
                for name in ("empty", "number", "time", "other")
            ),
            F.max(F.length(field)).alias("max_length"),
        )
    )


def topic_offset_audit(
    spark: SparkSession, data_dir: str, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report missing offsets, out-of-order records and the share of topic records for each topic partition.

    A skewed partition can hold most of a topic, so it is sorted in blocks of offsets. Each
    block is then joined to the maximum offset and record time of the preceding blocks.
    """
    partition_keys = ["topic", "msg_partition"]
    block_keys = [*partition_keys, "block"]
    records_df = read_all_messages(spark, data_dir).withColumn(
        "block", F.expr(f"msg_offset div {offsets_per_block}")
    )

    prior_blocks_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = (
        records_df.groupBy(*block_keys)
        .agg(F.max("msg_offset").alias("offset"), F.max("record_time").alias("time"))
        .select(
            *block_keys,
            *(
                F.max(name).over(prior_blocks_window).alias(f"{name}_before")
                for name in ("offset", "time")
            ),
        )
    )
    prior_records_window = (
        Window.partitionBy(*block_keys)
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records_df.select(
            *block_keys,
            "msg_offset",
            "record_time",
            F.octet_length("payload").alias("bytes"),
        )
        .withColumns(
            {
                "offset": F.max("msg_offset").over(prior_records_window),
                "time": F.max("record_time").over(prior_records_window),
            }
        )
        .join(prior_max_df, block_keys)
        .groupBy(*partition_keys)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr(
                "max(msg_offset) - min(msg_offset) - (count(*) - 1) AS missing_offsets"
            ),
            F.expr(
                "count_if(msg_offset > greatest(offset, offset_before) + 1) AS holes"
            ),
            F.expr(
                "count_if(record_time < greatest(time, time_before)) AS out_of_order"
            ),
            F.expr("coalesce(sum(bytes), 0) AS payload_bytes"),
        )
        .withColumn(
            "topic_share", F.expr("records / sum(records) OVER (PARTITION BY topic)")
        )
    )
