"""Deduplicate readings that devices resend within or across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import SOIL, Family
from furrow.sources.batch_tables import AppendTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.tables import reading_schema
from furrow.streaming.feeds import create_archive_feed
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_update_log_sink,
)


def deduplicate_readings(readings: DataFrame, family: Family) -> DataFrame:
    """Emit each distinct reading in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate, and a device stuck in a resend loop
    would skew a single task. An aggregation combines duplicates before the shuffle.
    It tracks the timestamps of the first and last batch containing each reading, and
    a reading is new while the two are equal.

    State is never evicted, so that duplicates are detected however late they arrive.
    """
    timestamped_df = readings.select(
        *family.reading_columns, F.current_timestamp().alias("batch_time")
    )
    flagged_df = timestamped_df.groupBy(family.reading_columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def distinct_readings_table(
    spark: SparkSession, family: Family, base: str
) -> AppendTable:
    return AppendTable(
        spark, table_path(base, f"distinct_{family.topic}"), reading_schema(family)
    )


def start_deduplication(
    readings: DataFrame, family: Family, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the output of ``deduplicate_readings`` to ``distinct_readings_table``. State survives restarts."""
    table = distinct_readings_table(readings.sparkSession, family, base)
    return start_update_log_sink(deduplicate_readings(readings, family), table, trigger)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Deduplicate soil readings across batches and restarts, and return the distinct readings."""
    base = base or create_scratch_dir(spark)
    await_all(
        [
            start_deduplication(
                create_archive_feed(spark, data_dir).readings(SOIL), SOIL, base
            )
        ]
    )
    return distinct_readings_table(spark, SOIL, base).read()
