"""Streaming ingestion that picks up zone registry changes without a restart."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import Family
from furrow.operators.joins import Lookup
from furrow.operators.zones import zone_lookup
from furrow.sources.batch_tables import AppendTable, SnapshotTable
from furrow.sources.files import table_path
from furrow.sources.registry import extract_listings, parse_documents, read_documents
from furrow.sources.tables import MESSAGE_KEY, stored_schema
from furrow.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch


class LiveRegistry:
    """A cached view of the zone registry, reloaded only when its files change.

    Each load is saved as a versioned snapshot, so a batch sees a consistent registry even if
    the files change while it runs. A document that can no longer be parsed, for example during
    an upload, falls back to its last valid text. Deleted documents are dropped.
    """

    def __init__(self, spark: SparkSession, path: str, versions_path: str):
        self.spark = spark
        self.path = path
        self.versions = SnapshotTable(
            spark, versions_path, "doc_id string, json_text string"
        )
        self._fingerprint: Row | None = None
        self._loaded: tuple[int, Lookup] | None = None

    def current(self) -> tuple[int, Lookup]:
        """Return the current version number and zone lookup, reloading the registry if it has changed."""
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        fingerprint = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, modificationTime, length))"
        ).first()
        if fingerprint != self._fingerprint:
            self._loaded, self._fingerprint = self._load(), fingerprint
        return self._loaded

    def _load(self) -> tuple[int, Lookup]:
        documents = parse_documents(read_documents(self.spark, self.path)).selectExpr(
            "string(doc_id) AS doc_id",
            "if(document IS NULL, NULL, json_text) AS readable_text",
        )
        joined = documents.join(self.versions.read(), "doc_id", "left")
        version = self.versions.next_batch_id()
        self.versions.write(
            joined.selectExpr(
                "doc_id", "coalesce(readable_text, json_text) AS json_text"
            ),
            version,
        )
        return version, zone_lookup(extract_listings(self.versions.read())).stored()


def live_zoned_table(spark: SparkSession, family: Family, base: str) -> AppendTable:
    schema = f"batch_no int, msg_partition bigint, msg_offset bigint, {stored_schema(family)}, registry_version int"
    return AppendTable(spark, table_path(base, f"live_{family.topic}_zone"), schema)


def start_refreshing_ingest(
    readings: DataFrame,
    family: Family,
    registry_path: str,
    base: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Enrich each batch with zones from the current registry and append it along with the registry version."""
    spark = readings.sparkSession
    table = live_zoned_table(spark, family, base)
    registry = LiveRegistry(spark, registry_path, f"{table.path}_registry")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version, zones = registry.current()
        table.write(
            zones.attach(batch).withColumn("registry_version", F.lit(version)), batch_id
        )

    stream = readings.select("batch_no", *MESSAGE_KEY, *family.reading_columns)
    return start_foreach_batch(stream, table.checkpoint, process_batch, trigger)
