"""Batch readers that validate the retained messages in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.families import FAMILIES, Family
from furrow.operators.validation import accepted, validate_messages
from furrow.sources.tables import union_families, read_known_sensors, read_messages


def read_retained_outcomes(
    spark: SparkSession, data_dir: str, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Validate the families' messages and return each with its ``topic``, ``outcome`` and, if accepted, reading."""
    known_sensors = read_known_sensors(spark, data_dir)

    def read_and_validate(family: Family) -> DataFrame:
        return validate_messages(
            read_messages(spark, data_dir, family), family, known_sensors
        )

    return union_families(read_and_validate, families)


def read_retained_readings(
    spark: SparkSession, data_dir: str, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Return the messages from the families' topics that pass validation."""
    return accepted(read_retained_outcomes(spark, data_dir, families))
