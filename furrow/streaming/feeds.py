"""Inputs for streaming jobs: topics exposed as streams of raw messages, validated messages or readings."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.families import Family
from furrow.operators.joins import Lookup
from furrow.operators.validation import (
    accepted,
    validate_messages,
    identify_senders,
    with_sent_id,
)
from furrow.session import clone_session
from furrow.sources.replay import replay
from furrow.sources.tables import MESSAGE_KEY, read_known_sensors
from furrow.sources.topics import EARLIEST, Archive, Source
from furrow.streaming.sinks import ZERO_INTERVAL, Trigger


@dataclass(frozen=True)
class Feed:
    """A message source with a lookup of known sensors and the starting offsets for the first run.

    File-based topics need a ``bookmarks`` directory to persist the position that "latest"
    resolved to, so that a restart does not skip messages that arrived in the meantime.
    """

    source: Source
    known: Lookup
    starting: str = EARLIEST
    bookmarks: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def messages(self, family: Family) -> DataFrame:
        """Return the topic's raw message envelopes."""
        return self.source.subscribe(family.topic, self.starting, self.bookmarks)

    def senders(self, family: Family) -> DataFrame:
        """Return every message with its ``sent_id`` and a ``known`` flag for that ID."""
        return identify_senders(self.messages(family), self._known_on(family))

    def checked(self, family: Family) -> DataFrame:
        """Return every message with its validation ``outcome`` and, if accepted, its parsed reading."""
        return validate_messages(self.messages(family), family, self._known_on(family))

    def readings(self, family: Family) -> DataFrame:
        """Return the messages that passed validation."""
        return accepted(self.checked(family))

    def prepared(self, lookup: Lookup, family: Family) -> Lookup:
        """Configure a lookup keyed by ``sensor_id`` to detect hot keys from the topic's existing messages."""
        return lookup.expecting(
            lambda: identify_senders(self.source.read(family.topic), self.known),
            "sensor_id",
        )

    def _known_on(self, family: Family) -> Lookup:
        return self.known.expecting(
            lambda: with_sent_id(self.source.read(family.topic)), "sent_id"
        )


def create_archive_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Create a feed that reads retained messages in place, for jobs that do not depend on batch boundaries."""
    return Feed(Archive(spark, data_dir), read_known_sensors(spark, data_dir))


def replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    family: Family,
    start_query: Callable[[Feed, Trigger], StreamingQuery],
    on_batch_complete: Callable[[int], None] | None = None,
    flush: bool = False,
) -> None:
    """Replay a family's retained payloads through the query from ``start_query``, one micro-batch per delivery.

    Each delivery is released only after the previous one is processed. No-data micro-batches
    are disabled because they would advance the watermark early. Raises ``RuntimeError`` if a delivery
    is not processed as exactly one batch. ``on_batch_complete`` receives each delivery number once its
    batch finishes. With ``flush``, a final empty batch emits the windows closed by the last delivery.
    """
    spark = clone_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )
    with replay(
        spark,
        data_dir,
        family,
        -math.inf,
        ["msg_key", *MESSAGE_KEY],
        whole_deliveries=True,
    ) as topic:
        deliveries = list(topic.pending)
        query = start_query(
            Feed(topic.broker, read_known_sensors(spark, data_dir)), ZERO_INTERVAL
        )
        try:
            for batch_id, batch_no in enumerate(deliveries):
                topic.release(below=batch_no + 1)
                query.processAllAvailable()
                if _last_batch_id(query) != batch_id:
                    raise RuntimeError(
                        f"delivery {batch_no} did not arrive as one batch; are folder renames atomic?"
                    )
                if on_batch_complete:
                    on_batch_complete(batch_no)
            if flush and deliveries:
                topic.mark_end(deliveries[-1])
                query.processAllAvailable()
        finally:
            query.stop()


def run_per_family_in_parallel[Result](
    func: Callable[[Family], Result], families: Sequence[Family]
) -> list[Result]:
    """Run ``func`` for each family concurrently, since a single topic's short batches leave cores idle."""
    with ThreadPoolExecutor(len(families)) as pool:
        return list(pool.map(func, families))


def _last_batch_id(query: StreamingQuery) -> int:
    """Return the last completed batch ID, allowing for an idle stream reporting the ID of its next batch."""
    progress = query.lastProgress
    return progress.batchId - ("addBatch" not in progress.durationMs)
