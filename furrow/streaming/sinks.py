"""Helpers for starting streaming queries and awaiting their termination.

Every query has its own checkpoint, so a restart resumes where it stopped.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow.sources.batch_tables import AppendTable
from furrow.sources.console import PREVIEW_ROWS
from furrow.sources.files import FileSystem, checkpoint_path, table_path

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class Trigger:
    """A processing-time trigger with an ``interval`` such as "10 seconds", or ``availableNow`` if none is set."""

    interval: str | None = None

    def writer_of(self, stream: DataFrame) -> DataStreamWriter:
        if self.interval is None:
            return stream.writeStream.trigger(availableNow=True)
        return stream.writeStream.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger()
ZERO_INTERVAL = Trigger("0 seconds")


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its id. It must be idempotent, as batches can be replayed.

    ``batch_no`` defaults to the batch id when the transport provides no delivery number.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "batch_no" in batch_df.columns:
            batch_df = batch_df.withColumn(
                "batch_no", F.expr(f"coalesce(batch_no, {batch_id})")
            )
        batch_handler(batch_df, batch_id)

    writer = trigger.writer_of(stream).outputMode(output_mode)
    return writer.foreachBatch(process_batch).start(checkpointLocation=checkpoint)


def start_table_sink(
    stream: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    partition_by: str | None = None,
    table_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a table exactly once, storing the checkpoint next to the table.

    Raises if the table has committed batches but no checkpoint, since Spark would skip new batches that reuse their ids.
    """
    fs = FileSystem(stream.sparkSession, path)
    if not fs.exists(checkpoint_path(path)) and fs.glob(
        table_path(path, "_spark_metadata/[0-9]*")
    ):
        raise RuntimeError(
            f"{path} belongs to another streaming query; was its checkpoint lost?"
        )
    writer = trigger.writer_of(stream)
    return writer.start(
        path,
        table_format,
        partitionBy=partition_by,
        checkpointLocation=checkpoint_path(path),
    )


def start_update_log_sink(
    stream: DataFrame, log: AppendTable, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the aggregate rows updated by each batch to ``log``, exactly once."""

    def append_updates(batch_df: DataFrame, batch_id: int) -> None:
        if log.has_batch(batch_id):
            # Force evaluation of an already written batch: Spark only commits its state when it is computed.
            batch_df.write.save(format="noop", mode="append")
        log.write(batch_df, batch_id)

    return start_foreach_batch(
        stream, log.checkpoint, append_updates, trigger, output_mode="update"
    )


def start_console_sink(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Print a stream's untruncated output after every trigger. The caller must await the query."""
    writer = trigger.writer_of(stream).outputMode(output_mode)
    return writer.start(
        format="console",
        checkpointLocation=checkpoint,
        truncate=False,
        numRows=PREVIEW_ROWS,
    )


def drain_to_table(stream: DataFrame, path: str) -> DataFrame:
    """Append all available data to a table, then read the table back."""
    await_all([start_table_sink(stream, path)])
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and propagate the error.

    ``queries`` may start each query lazily; if one fails to start, those already
    running are stopped.
    """
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
