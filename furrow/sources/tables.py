"""The Parquet tables in a data directory. Schemas are explicit, so reads trigger no schema inference job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.families import FAMILIES, Family
from furrow.functions.clock import HOUR, period_index, utc_date
from furrow.operators.joins import Lookup, union_by_name
from furrow.sources.files import table_path

ENVELOPE_SCHEMA = "msg_offset bigint, msg_partition bigint, msg_key string, payload binary, record_time timestamp, batch_no int"
MESSAGE_KEY = ["msg_partition", "msg_offset"]

_ZONE_SCHEMA = "zone_code bigint, zone_name string, latitude double, longitude double, sensor_type string"
OUTGOING_SCHEMA = "reading_id bigint, topic string, wire_id string, first_measure double, second_measure double, read_time timestamp"


def reading_schema(family: Family) -> str:
    return ", ".join(
        [
            "sensor_id string, event_time timestamp",
            *(f"{name} double" for name in family.measure_names),
        ]
    )


def stored_schema(family: Family) -> str:
    """Return the schema of a family's readings, including the zone columns."""
    return f"{reading_schema(family)}, {_ZONE_SCHEMA}"


def messages_table_name(topic: str) -> str:
    return f"{topic}_messages.parquet"


def registry_path(data_dir: str) -> str:
    return table_path(data_dir, "zone_registry.parquet")


def read_messages(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    """Read the retained records of a family's topic."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(
        table_path(data_dir, messages_table_name(family.topic))
    )


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained records of every topic, with a ``topic`` column."""
    return union_families(lambda family: read_messages(spark, data_dir, family))


def read_history(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    """Read the enriched readings written by earlier runs."""
    return spark.read.schema(stored_schema(family)).parquet(
        table_path(data_dir, f"{family.topic}_history.parquet")
    )


def read_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored readings of every family, with a ``topic`` column and all four measures."""
    return union_families(lambda family: read_history(spark, data_dir, family))


def read_outgoing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed readings that are waiting to be published."""
    return spark.read.schema(OUTGOING_SCHEMA).parquet(
        table_path(data_dir, "outgoing_readings.parquet")
    )


def read_known_sensors(spark: SparkSession, data_dir: str) -> Lookup:
    """Read the lookup that maps each ``wire_id`` accepted by validation to its ``sensor_id``."""
    path = table_path(data_dir, "known_sensors.parquet")
    return Lookup(
        spark.read.schema("wire_id string, sensor_id string").parquet(path), "wire_id"
    )


def generate_known_sensors(spark: SparkSession, count: int) -> Lookup:
    """Generate a sensor lookup without a table: ``sensor1`` maps to ``Sensor1``, and so on up to ``count``."""
    sensors = spark.range(1, count + 1).selectExpr(
        "'sensor' || id AS wire_id", "'Sensor' || id AS sensor_id"
    )
    return Lookup(sensors, "wire_id")


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add ``event_date`` (the UTC date), the partition column of stored readings."""
    return readings.withColumn("event_date", utc_date("event_time"))


def with_event_hour(readings: DataFrame, time: str = "event_time") -> DataFrame:
    """Add ``event_hour`` (hours since the epoch), the partition column of upserted tables."""
    return readings.withColumn("event_hour", period_index(time, HOUR))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new table and read it back. Fails instead of overwriting if ``path`` already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def union_families(
    build_df: Callable[[Family], DataFrame], families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Union the families' DataFrames with a leading ``topic`` column, filling missing columns with nulls."""
    return union_by_name(
        build_df(family).selectExpr(f"'{family.topic}' AS topic", "*")
        for family in families
    )
