"""Directory and persistence helpers for the cluster's configured file system."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SUFFIX = "_chk"


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir, name)


def checkpoint_path(table_dir: str) -> str:
    """Return a table's streaming checkpoint location, a sibling of the table directory."""
    return table_dir.rstrip("/") + CHECKPOINT_SUFFIX


class FileSystem:
    """A wrapper for the Hadoop file operations that Spark's readers and writers do not expose.

    An instance can delete only the directories that it created with ``new_folder``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_folders: set[str] = set()

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def sizes(self, directory: str) -> list[int]:
        """Return the size in bytes of each file in ``directory``."""
        return [
            status.getLen() for status in self._hadoop.listStatus(self._path(directory))
        ]

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, for use on other nodes."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        self._hadoop.createNewFile(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent``, named ``prefix`` plus a random suffix."""
        directory = self.qualified(table_path(parent, prefix + uuid.uuid4().hex))
        self.make_folder(directory)
        self._own_folders.add(directory)
        return directory

    def discard(self, directory: str | None) -> None:
        """Delete a directory created by this instance's ``new_folder``. Any other path is ignored."""
        if directory in self._own_folders:
            self._own_folders.remove(directory)
            self._hadoop.delete(self._path(directory), True)

    def session_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        directory = self.new_folder(parent, "furrow-")
        self._hadoop.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a directory under ``parent`` that is deleted when the context exits."""
        directory = self.new_folder(parent, "scratch-")
        try:
            yield directory
        finally:
            self.discard(directory)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets one that lasts as long as it does.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = FileSystem(spark, tempfile.gettempdir()).session_folder(
            tempfile.gettempdir()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory for tables that need not outlive the application."""
    shared_dir = get_shared_dir(spark)
    return FileSystem(spark, shared_dir).session_folder(shared_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, where it survives executor loss.

    This suits large results that are read several times, since each read is pruned and vectorized.
    """
    path = table_path(create_scratch_dir(rows.sparkSession), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of ``rows``. This costs less per call than ``materialize``, but more per row."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but disk-only, so the cached data never competes with tasks for executor memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
