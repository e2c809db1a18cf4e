"""Transport-agnostic access to topics as streams of message envelopes.

Every transport yields ``ENVELOPE_SCHEMA``, so jobs are independent of the message
source. ``batch_no`` identifies the delivery that a record arrived in; Kafka has no
deliveries and leaves it null.
"""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.limits import MAX_BATCH_BYTES
from furrow.sources.files import FileSystem, table_path
from furrow.sources.tables import ENVELOPE_SCHEMA, messages_table_name

EARLIEST = "earliest"
LATEST = "latest"

# Size of the id range that ``monotonically_increasing_id`` assigns to each task.
_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Archive:
    """A source that streams the retained message tables of a data directory in place, without copying them."""

    spark: SparkSession
    data_dir: str

    def subscribe(
        self,
        topic: str,
        starting_offsets: str = EARLIEST,
        bookmark_dir: str | None = None,
    ) -> DataFrame:
        if starting_offsets != EARLIEST:
            raise ValueError("an archive can only be read from its earliest record")
        path = table_path(self.data_dir, messages_table_name(topic))
        if not FileSystem(self.spark, path).is_folder(path):
            # The file stream source rejects a path to a single file, but accepts a glob that matches one.
            path = table_path(self.data_dir, "{" + messages_table_name(topic) + "}")
        return _read_file_stream(self.spark, path, bounded=True)

    def read(self, topic: str) -> DataFrame:
        """Read the entire topic as a batch DataFrame."""
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            table_path(self.data_dir, messages_table_name(topic))
        )


@dataclass(frozen=True)
class FileBroker:
    """A file-based broker: ``<root>/<topic>/batch_no=<delivery>/`` holds one delivery's Parquet files.

    If ``bounded`` is false, a micro-batch reads the entire backlog, even beyond ``MAX_BATCH_BYTES``.
    """

    spark: SparkSession
    root: str
    bounded: bool = True

    def subscribe(
        self,
        topic: str,
        starting_offsets: str = EARLIEST,
        bookmark_dir: str | None = None,
    ) -> DataFrame:
        """Stream a topic from its first delivery, or only the deliveries that arrive after subscribing.

        With a ``bookmark_dir``, "latest" is pinned at the first subscription, so that a
        restart does not skip data that arrived while the consumer was down. The backlog is
        skipped by partition pruning and never read.
        """
        if starting_offsets not in (EARLIEST, LATEST):
            raise ValueError(f"unknown starting position: {starting_offsets!r}")
        backlog_end = (
            self._backlog_end(topic, bookmark_dir)
            if starting_offsets == LATEST
            else None
        )
        return _read_file_stream(
            self.spark, self._folder(topic), self.bounded, after=backlog_end
        )

    def read(self, topic: str) -> DataFrame:
        """Read the entire topic as a batch DataFrame."""
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self._folder(topic))

    def publish(self, messages: DataFrame, topics: Sequence[str]) -> None:
        """Publish rows of ``topic, msg_key, payload, record_time`` as one new delivery per topic.

        All topics are written in one pass without a shuffle. Each task acts as a topic partition whose
        offsets increase across deliveries. Concurrent publishers to the same topic are not supported.
        """
        fs = FileSystem(self.spark, self.root)
        next_batches = {
            topic: max(self.deliveries(topic), default=-1) + 1 for topic in topics
        }
        batch_no_col = F.map_from_arrays(
            F.lit(list(next_batches)), F.lit(list(next_batches.values()))
        )[F.col("topic")]
        offset = (
            batch_no_col * _IDS_PER_TASK
            + F.monotonically_increasing_id() % _IDS_PER_TASK
        )
        records = messages.withColumns(
            {
                "msg_partition": F.spark_partition_id().cast("bigint"),
                "msg_offset": offset,
            }
        )
        with fs.temporary_folder(self.root) as staging_dir:
            records.write.parquet(f"{staging_dir}/records", partitionBy="topic")
            for topic, batch_no in next_batches.items():
                fs.make_folder(table_path(self.root, topic))
                staged_path = f"{staging_dir}/records/topic={topic}"
                if fs.exists(staged_path):
                    fs.rename(staged_path, self.delivery_path(topic, batch_no))

    def delivery_path(self, topic: str, batch_no: int | str) -> str:
        return posixpath.join(self.root, topic, f"batch_no={batch_no}")

    def deliveries(self, topic: str) -> list[int]:
        delivery_dirs = FileSystem(self.spark, self.root).glob(
            self.delivery_path(topic, "*")
        )
        return sorted(int(path.rpartition("=")[2]) for path in delivery_dirs)

    def _folder(self, topic: str) -> str:
        """Return the topic's directory, creating it on first read."""
        topic_dir = table_path(self.root, topic)
        FileSystem(self.spark, topic_dir).make_folder(topic_dir)
        return topic_dir

    def _backlog_end(self, topic: str, bookmark_dir: str | None) -> int | None:
        latest_batch_no = max(self.deliveries(topic), default=None)
        if bookmark_dir is None:
            return latest_batch_no
        fs = FileSystem(self.spark, bookmark_dir)
        marker_prefix = posixpath.join(bookmark_dir, topic, "after=")
        for marker_path in fs.glob(marker_prefix + "*"):
            saved_batch_no = marker_path.rpartition("=")[2]
            return int(saved_batch_no) if saved_batch_no else None
        fs.make_empty_file(
            marker_prefix + ("" if latest_batch_no is None else str(latest_batch_no))
        )
        return latest_batch_no


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. The session needs Spark's ``spark-sql-kafka`` package.

    ``options``, such as ``maxOffsetsPerTrigger`` or security settings, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self,
        topic: str,
        starting_offsets: str = EARLIEST,
        bookmark_dir: str | None = None,
    ) -> DataFrame:
        """Stream a topic; the connector stores the starting offsets in the query's own checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            **self.subscription(topic, starting_offsets)
        )
        return from_kafka_records(reader.load())

    def read(self, topic: str) -> DataFrame:
        """Read the entire topic as a batch DataFrame."""
        return from_kafka_records(
            self.spark.read.format("kafka")
            .options(**self.subscription(topic, EARLIEST))
            .load()
        )

    def subscription(self, topic: str, starting_offsets: str) -> dict[str, str]:
        """Return the reader options. ``minPartitions`` splits a high-volume sensor's skewed partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "minPartitions": self.spark.conf.get("spark.sql.shuffle.partitions"),
            **self.options,
        }

    def publish(self, messages: DataFrame, topics: Sequence[str]) -> None:
        """Publish rows of ``topic, msg_key, payload`` with at-least-once semantics."""
        records = to_kafka_records(messages.filter(F.col("topic").isin(*topics)))
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).options(**self.options).save()


Broker = FileBroker | KafkaBroker
Source = Archive | FileBroker | KafkaBroker


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "offset AS msg_offset",
        "bigint(partition) AS msg_partition",
        "string(key) AS msg_key",
        "value AS payload",
        "timestamp AS record_time",
        "int(NULL) AS batch_no",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("topic", "msg_key AS key", "payload AS value")


def _read_file_stream(
    spark: SparkSession, path: str, bounded: bool, after: int | None = None
) -> DataFrame:
    read_options = {"maxBytesPerTrigger": MAX_BATCH_BYTES.of(spark)} if bounded else {}
    stream = (
        spark.readStream.schema(ENVELOPE_SCHEMA).options(**read_options).parquet(path)
    )
    if after is not None:
        stream = stream.filter(f"batch_no > {after}")
    # A non-nullable batch_no lets Spark optimize away the fallback to the batch id and reuse its generated code.
    return stream.fillna({"batch_no": 0})
