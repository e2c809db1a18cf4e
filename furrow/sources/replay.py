"""Replay retained messages through a file-based topic whose deliveries are released on demand.

Jobs whose results depend on arrival time need this to reproduce what the live
consumer saw. All other jobs stream the retained table in place.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from furrow.families import Family
from furrow.sources.files import FileSystem, get_shared_dir, table_path
from furrow.sources.tables import read_messages
from furrow.sources.topics import FileBroker

# Small row groups let many tasks read a delivery in parallel, even if it was written as a few large files.
# Offsets, payloads and timestamps have high cardinality, so dictionary encoding is wasted work.
_WRITE_OPTIONS = {"parquet.block.size": 4 << 20, "parquet.enable.dictionary": False}


class Replay:
    """Message envelopes staged for replay, partitioned by ``batch_no`` in one parallel pass.

    Releasing a delivery takes a single directory rename.
    """

    def __init__(
        self,
        messages: DataFrame,
        topic: str,
        folder: str,
        whole_deliveries: bool = False,
    ):
        spark = messages.sparkSession
        self.topic = topic
        self._files = FileSystem(spark, folder)
        self._waiting = FileBroker(spark, table_path(folder, "waiting"))
        messages.write.options(**_WRITE_OPTIONS).parquet(
            table_path(self._waiting.root, topic), partitionBy="batch_no"
        )
        self.pending = self._waiting.deliveries(topic)
        self.broker = FileBroker(
            spark, table_path(folder, "released"), bounded=not whole_deliveries
        )
        self._files.make_folder(table_path(self.broker.root, topic))

    def release(self, below: float = math.inf) -> None:
        """Publish all pending deliveries, or only those with a ``batch_no`` less than ``below``."""
        while self.pending and self.pending[0] < below:
            delivery = self.topic, self.pending.pop(0)
            self._files.rename(
                self._waiting.delivery_path(*delivery),
                self.broker.delivery_path(*delivery),
            )

    def mark_end(self, batch_no: int) -> None:
        """Trigger one more, empty micro-batch so the stream can emit results finalized by the last delivery."""
        self._files.make_empty_file(
            table_path(self.broker.delivery_path(self.topic, batch_no), "end")
        )


@contextmanager
def replay(
    spark: SparkSession,
    data_dir: str,
    family: Family,
    below: float = math.inf,
    without: Sequence[str] = (),
    whole_deliveries: bool = False,
) -> Iterator[Replay]:
    """Replay a family's retained messages through a temporary topic that is deleted when the context exits.

    Deliveries with a ``batch_no`` less than ``below`` are released immediately. The envelope
    columns in ``without`` are not copied and are read as nulls. With ``whole_deliveries``,
    each micro-batch reads all available data, with no size limit.
    """
    shared_dir = get_shared_dir(spark)
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as tmp_dir:
        replayer = Replay(
            read_messages(spark, data_dir, family).drop(*without),
            family.topic,
            tmp_dir,
            whole_deliveries,
        )
        replayer.release(below)
        yield replayer
