"""Maintain a CO2 table and a change data feed of each micro-batch's inserts and updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import GAS
from furrow.operators.joins import union_by_name
from furrow.sources.batch_tables import AppendTable, UpsertTable
from furrow.sources.files import cached, create_scratch_dir, table_path
from furrow.sources.tables import read_history, with_event_hour
from furrow.streaming.feeds import replay_deliveries
from furrow.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch

_UPSERT_KEY = ["sensor_id", "event_time", "event_hour"]


def co2_values_table(spark: SparkSession, base: str) -> UpsertTable:
    schema = "sensor_id string, event_time timestamp, co2 double, event_hour bigint"
    return UpsertTable(spark, table_path(base, "co2_values"), schema, "event_hour")


def co2_changes_table(spark: SparkSession, base: str) -> AppendTable:
    schema = "batch_no int, sensor_id string, event_time timestamp, change_type string, old_co2 double, new_co2 double"
    return AppendTable(spark, table_path(base, "co2_changes"), schema)


def start_change_feed(
    readings: DataFrame, history: DataFrame, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each batch's maximum CO2 per sensor and event time, and log every ``insert`` and ``update``.

    The table is initialized from ``history`` if it does not exist. Changes are logged first
    and then applied to the table from the log, so the two stay consistent after a crash,
    and only the hourly partitions that contain changes are rewritten.
    """
    target = co2_values_table(readings.sparkSession, base)
    changelog = co2_changes_table(readings.sparkSession, base)
    target.create(
        with_event_hour(history).groupBy(_UPSERT_KEY).agg(F.max("co2").alias("co2"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if target.has_batch(batch_id):
            return
        with cached(batch):
            changelog.write(
                _detect_changes(
                    target.read_partitions(target.partitions_of(batch)), batch
                ),
                batch_id,
            )
        changes = with_event_hour(changelog.read_batch(batch_id)).select(
            *_UPSERT_KEY, "new_co2"
        )
        grouped = union_by_name(
            [target.read_partitions(target.partitions_of(changes)), changes]
        ).groupBy(_UPSERT_KEY)
        target.write(
            grouped.agg(F.expr("coalesce(max(new_co2), max(co2)) AS co2")), batch_id
        )

    return start_foreach_batch(
        with_event_hour(readings).select(*_UPSERT_KEY, "co2", "batch_no"),
        changelog.checkpoint,
        process_batch,
        trigger,
    )


def _detect_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    old_values = existing.selectExpr(*_UPSERT_KEY, "co2 AS old_co2", "true AS existed")
    combined = (
        union_by_name([old_values, batch])
        .groupBy(_UPSERT_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("existed", "old_co2", "co2", "batch_no")
            )
        )
    )
    changes = combined.filter("co2 IS NOT NULL AND NOT co2 <=> old_co2")
    change_type = "if(existed, 'update', 'insert') AS change_type"
    return changes.selectExpr(
        "batch_no", "sensor_id", "event_time", change_type, "old_co2", "co2 AS new_co2"
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained CO2 deliveries on top of the history and return each delivery's inserts and updates."""
    base = create_scratch_dir(spark)
    history = read_history(spark, data_dir, GAS)
    replay_deliveries(
        spark,
        data_dir,
        GAS,
        lambda feed, trigger: start_change_feed(
            feed.readings(GAS), history, base, trigger
        ),
    )
    return co2_changes_table(spark, base).read()
