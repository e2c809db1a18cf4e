"""Parquet tables with exactly-once writes from ``foreachBatch``.

Spark retries a batch after a failure, so each write goes to its own directory,
``batch=<id>_<random>/``, and is committed only once Spark writes ``_SUCCESS`` there.
Committed batches are skipped. Batch ids are unique only within one streaming query,
so a table records the id of the query that writes it and rejects any other query.
"""

import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.limits import SMALL_FILE_BYTES
from furrow.operators.joins import split_by_keys
from furrow.session import clone_session
from furrow.sources.files import FileSystem, cached, cached_on_disk, checkpoint_path

# Batch id reserved for a table's initial load; streaming batch ids start at 0.
_INITIAL_BATCH = -1


class BatchTable:
    """Base class that manages batch directories and idempotent writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.checkpoint = checkpoint_path(path)
        self._log = path
        self._files = FileSystem(spark, path)
        self._write_options: Mapping[str, object] = {}
        self._owner: str | None = None
        self._last_written: tuple[int, str] | None = None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed.

        Only the latest batch can be retried. An older batch id or a different streaming
        query raises an error, since continuing would skip new data.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._owner = self._owner or (query_id and self._noted("query", query_id))
        if query_id and query_id != self._owner:
            raise RuntimeError(
                f"{self.path} belongs to another streaming query; was its checkpoint lost or replaced?"
            )
        last_id, _ = self._last() or (None, None)
        if last_id is not None and batch_id < last_id:
            raise RuntimeError(
                f"{self.path} is already past batch {batch_id}; was its checkpoint lost or replaced?"
            )
        return batch_id == last_id

    def is_new(self) -> bool:
        return self._last() is None

    def next_batch_id(self) -> int:
        return (self._last() or (_INITIAL_BATCH,))[0] + 1

    def create(self, df: DataFrame) -> None:
        """Start the table with ``rows``, unless it already exists."""
        if self.is_new():
            self.write(df, _INITIAL_BATCH)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has_batch(batch_id):
            batch_dir = self._files.new_folder(self._log, f"batch={batch_id}_")
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.options(**self._write_options).parquet(
                batch_dir, "append", self.partition_by
            )
            self._last_written = batch_id, batch_dir

    def _noted(self, key: str, value: str) -> str:
        """Return the value of the marker file for ``key``, creating the marker with ``value`` if it is missing."""
        marker_prefix = f"/_{key}-"
        for marker_path in self._files.glob(self._log + marker_prefix + "*"):
            return marker_path.rpartition(marker_prefix)[2]
        self._files.make_empty_file(self._log + marker_prefix + value)
        return value

    def _last(self) -> tuple[int, str] | None:
        """Return the latest committed batch's id and directory. An active writer caches them to avoid a listing."""
        return self._last_written or max(self._folders().items(), default=None)

    def _folders(self, batch_id: int | str = "*") -> dict[int, str]:
        """Map committed batch ids to their directories in ascending order, optionally for one batch only."""
        batch_dirs = map(
            posixpath.dirname,
            self._files.glob(f"{self._log}/batch={batch_id}_*/_SUCCESS"),
        )
        return dict(
            sorted(
                (int(path.rpartition("=")[2].partition("_")[0]), path)
                for path in batch_dirs
            )
        )

    def _batches(self, before: int | None) -> list[str]:
        return [
            batch_dir
            for batch_id, batch_dir in self._folders().items()
            if before is None or batch_id < before
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .select(F.inline(F.lit(None).cast(f"array<struct<{self.schema}>>")))
                .limit(0)
            )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("batch")
        )


class AppendTable(BatchTable):
    """An append-only table to which each batch adds rows."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches with an id less than ``before``."""
        return self._read(self._batches(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        last_id, batch_dir = self._last_written or (None, None)
        return self._read(
            [batch_dir]
            if batch_id == last_id
            else list(self._folders(batch_id).values())
        )


class SnapshotTable(BatchTable):
    """A small state table that each batch rewrites in full.

    A writer retains its two latest snapshots and deletes the older ones it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._previous: str | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding ``before``, which must be the latest or next batch id."""
        last_id, path = self._last_written or (None, None)
        return self._read(
            [path]
            if path and (before is None or last_id < before)
            else self._batches(before)[-1:]
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        previous_batch = self._last_written
        super().write(df, batch_id)
        if previous_batch and previous_batch != self._last_written:
            self._files.discard(self._previous)
            _, self._previous = previous_batch


class UpsertTable(BatchTable):
    """A standard partitioned Parquet table in which each batch overwrites the partitions it writes.

    A batch is staged next to the table, in ``<table>_batches``, and its partitions are
    then renamed into place. Between batches, any Parquet reader sees exactly the current
    rows at ``path``. If a crash interrupts the renames, the next write completes them.

    A writer deletes only the replaced partitions that it wrote itself. Those from earlier runs
    are moved to ``superseded``, which is never read and which its owner may empty at any time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        super().__init__(spark, path, schema, partition_by)
        self._log = path.rstrip("/") + "_batches"
        self.superseded = f"{self._log}/superseded"
        self._own_partitions: set[str] = set()

    def read(self) -> DataFrame:
        if self.is_new():
            return self._read([])
        self._require_own_layout()
        return self._read([self.path])

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing any others."""
        partition_dirs = (
            f"{self.path}/{self.partition_by}={value}" for value in values
        )
        return self._read(list(filter(self._files.exists, partition_dirs)))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition values in ``df`` as strings, since not every date round-trips through Python."""
        values_df = df.select(self.partition_by).dropna().distinct()
        return [
            value
            for (value,) in values_df.select(
                F.col(self.partition_by).cast("string")
            ).collect()
        ]

    def has_batch(self, batch_id: int) -> bool:
        is_committed = super().has_batch(batch_id)
        if self._last_written is None:
            if self.is_new() and self._files.glob(f"{self.path}/*"):
                raise RuntimeError(
                    f"{self.path} holds files, but {self._log} has no batch that wrote them"
                )
            self._require_own_layout()
            self._files.make_folder(self.path)
            for batch_dir in self._batches(None)[-1:]:
                self._publish(batch_dir)
        return is_committed

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partitions present in ``df``."""
        previous_batch = self._last_written
        super().write(self._laid_out(df), batch_id)
        self._conclude(previous_batch)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, reading and rewriting only the affected partitions.

        ``merge_fn`` takes the union of existing and new rows and returns one row per key. A caller
        that already has the partition values of ``df`` can pass them as ``touching`` to save a scan.
        """
        if self.has_batch(batch_id):
            return
        is_new = self.is_new()
        with cached(df) if touching is None and not is_new else nullcontext():
            partitions = (
                []
                if is_new
                else self.partitions_of(df if touching is None else touching)
            )
            self._fold(df, batch_id, merge_fn, partitions)

    def replace_partition(self, df: DataFrame, value: str) -> None:
        """Overwrite one partition with the matching rows of ``df``, leaving it empty if none match."""
        previous_batch = self._last_written
        batch_id = self.next_batch_id()
        if not self.has_batch(batch_id):
            batch_dir = self._files.new_folder(self._log, f"batch={batch_id}_")
            partition_df = df.filter(F.col(self.partition_by) == value).drop(
                self.partition_by
            )
            partition_df.write.parquet(f"{batch_dir}/{self.partition_by}={value}")
            self._files.make_empty_file(f"{batch_dir}/_SUCCESS")
            self._last_written = batch_id, batch_dir
            self._conclude(previous_batch)

    def _fold(
        self, df: DataFrame, batch_id: int, merge_fn: Callable, partitions: list[str]
    ) -> None:
        self.write(merge_fn(self.read_partitions(partitions).unionByName(df)), batch_id)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one as several."""
        return df.hint("rebalance", self.partition_by)

    def _conclude(self, previous_batch: tuple[int, str] | None) -> None:
        if previous_batch != self._last_written:
            self._own_partitions.update(self._publish(self._last_written[1]))
            if previous_batch:
                self._files.discard(previous_batch[1])

    def _publish(self, batch_dir: str) -> list[str]:
        partitions = [
            posixpath.basename(staged_dir)
            for staged_dir in self._files.glob(f"{batch_dir}/*=*")
        ]
        for name in partitions:
            if self._files.exists(target_dir := f"{self.path}/{name}"):
                owned = name in self._own_partitions
                trash_dir = (
                    f"{batch_dir}/replaced"
                    if owned
                    else f"{self.superseded}/{posixpath.basename(batch_dir)}"
                )
                self._files.make_folder(trash_dir)
                self._files.rename(target_dir, f"{trash_dir}/{name}")
            self._files.rename(f"{batch_dir}/{name}", target_dir)
        return partitions

    def _require_own_layout(self) -> None:
        if self._noted("layout", self.partition_by) != self.partition_by:
            raise ValueError(f"{self.path} is not laid out by {self.partition_by}")


class SortedUpsertTable(UpsertTable):
    """A large ``UpsertTable``, unique on ``keys``, that shuffles little more than the incoming rows.

    A few late rows can force a partition rewrite, so existing rows with no matching incoming key
    are copied without a shuffle. Small files are always compacted with the new rows to keep the
    file count down. Rows are written without rebalancing, so ``merge_fn`` should range-partition
    them by the partition column and the keys. Range partitioning takes several passes, so the
    existing rows passed to ``merge_fn`` are selected once and cached.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        keys: Sequence[str],
        **write_options,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self._write_options = write_options

    @cached_property
    def _in_small_splits(self) -> UpsertTable:
        """This table with input splits small enough for the sort in a partitioned write to fit in memory."""
        spark = clone_session(self.spark, {"spark.sql.files.maxPartitionBytes": "32m"})
        return UpsertTable(spark, self.path, self.schema, self.partition_by)

    def _fold(
        self, df: DataFrame, batch_id: int, merge_fn: Callable, partitions: list[str]
    ) -> None:
        partitions = [
            value
            for value in partitions
            if self._files.exists(f"{self.path}/{self.partition_by}={value}")
        ]
        sizes = (
            size
            for value in partitions
            for size in self._files.sizes(f"{self.path}/{self.partition_by}={value}")
        )
        small_file_bytes = SMALL_FILE_BYTES.of(self.spark)
        if all(size < small_file_bytes for size in sizes):
            existing = self.read_partitions(partitions)
            with cached_on_disk(existing) if partitions else nullcontext():
                self.write(merge_fn(existing.unionByName(df)), batch_id)
            return
        existing = self._in_small_splits.read_partitions(partitions)
        is_small_file = F.col("_metadata.file_size") < small_file_bytes
        updates = df.filter(F.col(self.partition_by).cast("string").isin(partitions))
        with split_by_keys(existing.filter(~is_small_file), updates, self.keys) as (
            matched,
            unchanged,
        ):
            # Without the select, Spark flattens this union into the next one and misses the cache.
            with cached_on_disk(
                existing.filter(is_small_file)
                .unionByName(matched)
                .select(existing.columns)
            ) as to_merge:
                self.write(
                    merge_fn(to_merge.unionByName(df)).unionByName(unchanged), batch_id
                )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df
