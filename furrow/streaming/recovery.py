"""Fault-tolerant ingestion, and a recovery drill that verifies it against the retained messages."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE
from furrow.sources.batch_tables import AppendTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.replay import replay
from furrow.sources.tables import MESSAGE_KEY, read_known_sensors
from furrow.streaming.feeds import Feed
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
)


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a recovery drill."""


def ingested_table(spark: SparkSession, base: str) -> AppendTable:
    schema = (
        "msg_partition bigint, msg_offset bigint, sensor_id string, event_time timestamp,"
        " temperature double, humidity double, run_no int"
    )
    return AppendTable(spark, table_path(base, "ingested_readings"), schema)


def start_numbered_run(
    readings: DataFrame,
    base: str,
    run_no: int,
    after_write: Callable[[int], None] | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest the temperature readings not written by an earlier run, tagged with ``run_no``.

    ``after_write`` is called with each batch id after the batch is written but before
    it is committed to the checkpoint.
    """
    table = ingested_table(readings.sparkSession, base)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df.withColumn("run_no", F.lit(run_no)), batch_id)
        if after_write:
            after_write(batch_id)

    return start_foreach_batch(
        readings.select(*MESSAGE_KEY, *CLIMATE.reading_columns),
        table.checkpoint,
        write_batch,
        trigger,
    )


def checkpointed_ingest(
    spark: SparkSession, data_dir: str, stop_before: int = 3
) -> DataFrame:
    """Run a recovery drill and return its table, which must contain every accepted message exactly once.

    Run 1 stops before delivery ``stop_before``, and the remaining deliveries arrive while
    the query is down. Run 2 crashes between writing a batch and committing it to the
    checkpoint (the worst case), and is restarted. Run 3 finds no new data.
    """
    base = create_scratch_dir(spark)
    failed_batch_ids: list[int] = []

    def inject_failure(batch_id: int) -> None:
        failed_batch_ids.append(batch_id)
        raise InjectedFailure(f"planned crash after storing batch {batch_id}")

    with replay(spark, data_dir, CLIMATE, below=stop_before) as topic_replay:
        feed = Feed(topic_replay.broker, read_known_sensors(spark, data_dir))

        def run_ingest(
            run_no: int, after_write: Callable[[int], None] | None = None
        ) -> None:
            await_all(
                [start_numbered_run(feed.readings(CLIMATE), base, run_no, after_write)]
            )

        run_ingest(1)
        topic_replay.release()
        try:
            run_ingest(2, inject_failure)
        except StreamingQueryException:
            if not failed_batch_ids:
                raise
            run_ingest(2)
        run_ingest(3)
    return ingested_table(spark, base).read()
