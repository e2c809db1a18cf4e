"""Transport jobs: publishing, subscribing and quarantining messages that fail validation."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, FAMILIES, Family, get_family_by_topic
from furrow.operators.encoding import (
    MEASURE_SLOTS,
    encode_readings,
    get_unpublishable_readings,
)
from furrow.operators.validation import OK, with_payload_text
from furrow.sources.batch_tables import AppendTable
from furrow.sources.files import create_scratch_dir, table_path
from furrow.sources.replay import replay
from furrow.sources.tables import (
    MESSAGE_KEY,
    OUTGOING_SCHEMA,
    union_families,
    read_known_sensors,
    read_outgoing,
)
from furrow.sources.topics import LATEST, Broker, FileBroker, Source
from furrow.streaming.feeds import Feed, create_archive_feed
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    drain_to_table,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"


def read_failures(spark: SparkSession, base: str) -> DataFrame:
    """Return the readings that failed batch or streaming publishing, each with its ``failure`` reason."""
    return (
        _failures_table(spark, base, "publish")
        .read()
        .union(_failures_table(spark, base, "publisher").read())
    )


def publish(readings: DataFrame, broker: Broker, base: str) -> dict[str, int]:
    """Publish typed readings to their topics, and return failure counts by reason.

    Readings with an unknown topic or a null field go to a failures table under ``base`` and do not block the rest.
    """
    failures = _failures_table(readings.sparkSession, base, "publish")
    return _publish_batch(readings, failures.next_batch_id(), broker, failures)


def start_publisher(
    readings: DataFrame, broker: Broker, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the streaming equivalent of ``publish``, with one delivery per micro-batch."""
    failures = _failures_table(readings.sparkSession, base, "publisher")
    return start_foreach_batch(
        readings,
        failures.checkpoint,
        partial(_publish_batch, broker=broker, log=failures),
        trigger,
    )


def _failures_table(spark: SparkSession, base: str, writer_name: str) -> AppendTable:
    """Return a writer's failures table. Writers assign batch ids independently, so they cannot share one."""
    return AppendTable(
        spark,
        table_path(base, f"{writer_name}_failures"),
        f"{OUTGOING_SCHEMA}, failure string",
    )


def _publish_batch(
    readings: DataFrame, batch_id: int, broker: Broker, log: AppendTable
) -> dict[str, int]:
    """Publish a batch, then commit it by logging its failures. Only a crash between the two causes duplicates."""
    if not log.has_batch(batch_id):
        broker.publish(encode_readings(readings), [family.topic for family in FAMILIES])
        log.write(get_unpublishable_readings(readings), batch_id)
    failure_counts = dict(log.read_batch(batch_id).groupBy("failure").count().collect())
    if failure_counts:
        logger.warning(
            "readings that were not published: %s; they are kept in %s",
            failure_counts,
            log.path,
        )
    return failure_counts


def decoded_stream(
    source: Source, topic: str, starting_offsets: str, bookmarks: str | None = None
) -> DataFrame:
    """Stream a topic's message envelopes with the payload decoded as text, without trimming or validation."""
    return with_payload_text(
        source.subscribe(topic, starting_offsets, bookmarks)
    ).select(*MESSAGE_KEY, "payload_text", "record_time")


def rejected_stream(feed: Feed) -> DataFrame:
    """Stream the messages from all topics that fail validation, with the reject reason and full payload."""

    def get_rejected_messages(family: Family) -> DataFrame:
        rejected_df = feed.checked(family).filter(f"outcome != '{OK}'")
        return with_payload_text(rejected_df).selectExpr(
            *MESSAGE_KEY, "record_time", "outcome AS reject_reason", "payload_text"
        )

    return union_families(get_rejected_messages)


def topic_sink(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the queued readings to file-backed topics, then read the messages back."""
    broker = _publish_outgoing(spark, data_dir, base or create_scratch_dir(spark))
    return union_families(
        lambda family: with_payload_text(broker.read(family.topic)).select(
            "msg_key", "payload_text"
        )
    )


def publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the queued readings through the transport and return those that pass consumer validation."""
    base = create_scratch_dir(spark)
    feed = Feed(
        _publish_outgoing(spark, data_dir, base), read_known_sensors(spark, data_dir)
    )

    def consume_readings(family: Family) -> DataFrame:
        measure_columns = [
            F.col(name).alias(slot)
            for name, slot in zip(family.measure_names, MEASURE_SLOTS)
        ]
        return feed.readings(family).select("sensor_id", "event_time", *measure_columns)

    return drain_to_table(
        union_families(consume_readings), table_path(base, "consumed_readings")
    )


def topic_stream(
    spark: SparkSession,
    data_dir: str,
    topic: str = CLIMATE.topic,
    starting_offsets: str = LATEST,
    subscribe_before: int = 1,
) -> DataFrame:
    """Subscribe to a topic just before retained delivery ``subscribe_before``, and write the envelopes to a table."""
    with replay(
        spark, data_dir, get_family_by_topic(topic), below=subscribe_before
    ) as topic_replay:
        stream = decoded_stream(topic_replay.broker, topic, starting_offsets)
        topic_replay.release()
        return drain_to_table(
            stream, table_path(create_scratch_dir(spark), "envelopes")
        )


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write every rejected message to a dead-letter table, so that none is dropped silently."""
    rejected_df = rejected_stream(create_archive_feed(spark, data_dir))
    return drain_to_table(
        rejected_df, table_path(base or create_scratch_dir(spark), QUARANTINE_TABLE)
    )


def _publish_outgoing(spark: SparkSession, data_dir: str, base: str) -> FileBroker:
    broker = FileBroker(spark, table_path(base, "topics"))
    publish(read_outgoing(spark, data_dir), broker, base)
    return broker
