"""Ingest each family's stream into an append-only raw table and a merge table keyed by sensor and event time.

Both tables are stored under a base directory and partitioned by event time, each with its
own checkpoint alongside. Rerunning a job with the same ``base`` processes only the messages
that arrived since the last run.
"""

from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, FAMILIES, GAS, SOIL, Family
from furrow.functions.numeric import is_finite
from furrow.limits import MAX_BATCH_BYTES
from furrow.operators.joins import Lookup, union_by_name
from furrow.operators.ranking import first_row_per_group
from furrow.operators.skew import aggregate_with_range_partitioning
from furrow.operators.validation import OK, UNKNOWN_SENSOR, accepted
from furrow.operators.zones import ZONE_COLUMNS, listing_order, zone_lookup
from furrow.session import clone_session
from furrow.sources.batch_tables import AppendTable, SortedUpsertTable
from furrow.sources.delta import DeltaUpsertTable
from furrow.sources.files import cached, cached_on_disk, create_scratch_dir, table_path
from furrow.sources.registry import read_listings
from furrow.sources.tables import (
    union_families,
    read_history,
    stored_schema,
    with_event_date,
    with_event_hour,
)
from furrow.streaming.feeds import (
    Feed,
    create_archive_feed,
    replay_deliveries,
    run_per_family_in_parallel,
)
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
    start_table_sink,
)

PARQUET = "parquet"
DELTA = "delta"
TABLE_FORMATS = (PARQUET, DELTA)

# Sort by sensor first: its rows repeat the same zone columns, which compress well in files and shuffles when adjacent.
MERGE_KEY = ["sensor_id", "event_time"]

_TIME_PARTITION_COLUMNS = ["event_date", "event_hour"]

# Late data causes each hourly partition to be rewritten many times, so the stronger codec pays off.
# It compresses the short runs in per-sensor columns better as plain values than as dictionary indices.
_MERGE_WRITE_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{name}": False
        for name in ["sensor_id", *ZONE_COLUMNS]
    },
}


@dataclass(frozen=True)
class StorageLayout:
    """Table format and partitioning. These cannot change once the tables exist.

    With Parquet, a batch rewrites every hourly partition of the merge table that it touches.
    ``merge_by_date`` partitions by date instead, which produces fewer files for a small fleet
    with infrequent merges. Delta rewrites individual files regardless.
    """

    table_format: str = PARQUET
    merge_by_date: bool = False

    def __post_init__(self):
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"the table format must be one of {TABLE_FORMATS}, not {self.table_format!r}"
            )


PARQUET_BY_HOUR = StorageLayout()


class FamilyTables:
    """A sensor family's tables and the streaming queries that write to them."""

    def __init__(
        self,
        spark: SparkSession,
        family: Family,
        base: str,
        layout: StorageLayout = PARQUET_BY_HOUR,
    ):
        self.spark = spark
        self.family = family
        self.table_format = layout.table_format
        self.raw_path = table_path(base, family.raw_table)
        partition_schema = "event_date date, event_hour bigint"
        table_args = (
            spark,
            table_path(base, family.merge_table),
            f"batch_no int, {stored_schema(family)}, {partition_schema}",
        )
        self._period = (
            "event_date"
            if layout.merge_by_date or layout.table_format == DELTA
            else "event_hour"
        )
        if layout.table_format == DELTA:
            self.merged = DeltaUpsertTable(*table_args, self._period, MERGE_KEY)
        else:
            self.merged = SortedUpsertTable(
                *table_args, self._period, MERGE_KEY, **_MERGE_WRITE_OPTIONS
            )
        outcomes_path = table_path(base, f"{family.topic}_outcomes")
        self.outcomes = AppendTable(
            spark, outcomes_path, f"outcome string, {partition_schema}, count bigint"
        )

    def start_raw(
        self, feed: Feed, zones: Lookup, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Append every accepted reading to the raw table, one row per registry listing of its sensor."""
        readings = feed.readings(self.family).select(self.family.reading_columns)
        enriched = feed.prepared(zones, self.family).attach(readings)
        return start_table_sink(
            with_event_date(enriched),
            self.raw_path,
            trigger,
            "event_date",
            self.table_format,
        )

    def read_raw(self) -> DataFrame:
        return self.spark.read.load(
            self.raw_path, self.table_format, self._raw_schema()
        )

    def follow_raw(self) -> DataFrame:
        """Read the raw table as a stream of its existing rows and every batch committed later."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES.of(self.spark)
        )
        return reader.load(self.raw_path, self.table_format, self._raw_schema())

    def _raw_schema(self) -> str | None:
        return (
            f"{stored_schema(self.family)}, event_date date"
            if self.table_format == PARQUET
            else None
        )

    def create_merged(self, history: DataFrame) -> None:
        """Start the merge table from earlier readings, unless it already exists."""
        self.merged.create(
            self._winners(history.withColumn("batch_no", F.expr("int(NULL)")))
        )

    def start_merge(
        self, feed: Feed, zones: Lookup, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Upsert every micro-batch on sensor ID and event time.

        The first pass logs message counts by outcome and hour, which also identifies the partitions
        to rewrite. The upsert makes several more passes, so the parsed batch is cached until it is
        merged. The enriched batch is cached as well only if the zone join requires a shuffle.
        """
        zones = feed.prepared(zones, self.family)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached_on_disk(batch):
                validated = _with_time_partitions(batch)
                self.outcomes.write(
                    validated.groupBy("outcome", *_TIME_PARTITION_COLUMNS).count(),
                    batch_id,
                )
                enriched = zones.attach(accepted(validated).drop("outcome"))
                with nullcontext() if zones.fits_broadcast() else cached(enriched):
                    self.merged.upsert(
                        enriched,
                        batch_id,
                        self._winners,
                        touching=self.outcomes.read_batch(batch_id),
                    )

        stream = feed.checked(self.family).select(
            "outcome", "batch_no", *self.family.reading_columns
        )
        return start_foreach_batch(
            stream, self.merged.checkpoint, process_batch, trigger
        )

    def read_merged(self) -> DataFrame:
        return self.merged.read().drop("batch_no", "event_hour")

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by merge key, preferring the latest delivery, then the highest measures, then the first listing.

        The delivery number is stored with each row, so the result does not depend on micro-batch
        boundaries. Historical rows have no delivery number and rank last. A single shuffle both
        co-locates the duplicates and leaves the output in the table's sort order.
        """
        order = [
            *map(F.desc, ["batch_no", *self.family.measure_names]),
            *listing_order(),
        ]
        keys = [self._period, *MERGE_KEY]
        return aggregate_with_range_partitioning(
            _with_time_partitions(rows),
            keys,
            lambda df: first_row_per_group(df, keys, order),
        )


def _with_time_partitions(readings: DataFrame) -> DataFrame:
    return with_event_hour(with_event_date(readings))


def start_ingest(
    feed: Feed,
    zones: Lookup,
    base: str,
    trigger: Trigger = AVAILABLE_NOW,
    layout: StorageLayout = PARQUET_BY_HOUR,
) -> Iterator[StreamingQuery]:
    """Start and yield the raw and merge queries of every family, for use with ``await_all``."""
    for family in FAMILIES:
        tables = FamilyTables(feed.spark, family, base, layout)
        yield tables.start_merge(feed, zones, trigger)
        yield tables.start_raw(feed, zones, trigger)


def ingest_report(
    spark: SparkSession, base: str, layout: StorageLayout = PARQUET_BY_HOUR
) -> DataFrame:
    """Report validation outcomes, row counts and the latest event time per topic for the tables under ``base``."""

    def summarize_family(family: Family) -> DataFrame:
        tables = FamilyTables(spark, family, base, layout)
        raw = tables.read_raw().selectExpr("event_time AS raw_time")
        merged = tables.read_merged().selectExpr("true AS merged")
        return union_by_name([tables.outcomes.read(), raw, merged]).selectExpr(
            "coalesce(sum(count), 0) AS messages",
            f"coalesce(sum(count) FILTER (WHERE outcome = '{UNKNOWN_SENSOR}'), 0) AS unknown_sensor",
            f"coalesce(sum(count) FILTER (WHERE outcome = '{OK}'), 0) AS accepted",
            "count(raw_time) AS raw_rows",
            "count(merged) AS merged_rows",
            "max(raw_time) AS last_event_time",
        )

    return union_families(summarize_family)


def all_family_streams(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Ingest all three topics concurrently into their six tables and return the ingest report."""
    base = base or create_scratch_dir(spark)
    await_all(
        start_ingest(
            create_archive_feed(spark, data_dir),
            _materialize_zone_lookup(spark, data_dir),
            base,
        )
    )
    return ingest_report(spark, base)


def raw_zone_table(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Load the raw tables of all families concurrently and summarize them by topic and date."""
    base, feed = base or create_scratch_dir(spark), create_archive_feed(spark, data_dir)
    zones = _materialize_zone_lookup(spark, data_dir)
    await_all(
        FamilyTables(spark, family, base).start_raw(feed, zones) for family in FAMILIES
    )
    return _summarize_by_topic_and_date(
        union_families(lambda family: FamilyTables(spark, family, base).read_raw())
    )


def merged_zone_table(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Load the merge tables of all families concurrently, without history, and summarize them by topic and date."""
    base, feed = base or create_scratch_dir(spark), create_archive_feed(spark, data_dir)
    zones = _materialize_zone_lookup(spark, data_dir)
    await_all(
        FamilyTables(spark, family, base).start_merge(feed, zones)
        for family in FAMILIES
    )
    return _summarize_by_topic_and_date(
        union_families(lambda family: FamilyTables(spark, family, base).read_merged())
    )


def raw_temperature_humidity_zone(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Stream the temperature topic, validated and enriched, into its append-only table."""
    return _store_raw(spark, data_dir, CLIMATE, base)


def raw_co2_zone(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Stream the CO2 topic, validated and enriched, into its append-only table."""
    return _store_raw(spark, data_dir, GAS, base)


def raw_soil_moisture_zone(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Stream the soil topic, validated and enriched, into its append-only table."""
    return _store_raw(spark, data_dir, SOIL, base)


def temperature_humidity_zone_merge(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the temperature topic into its history. Resends get a new record timestamp and remain separate rows."""
    return _store_merged(spark, data_dir, CLIMATE, base)


def co2_zone_merge(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the CO2 topic into its history. Resends keep the device timestamp and are deduplicated."""
    return _store_merged(spark, data_dir, GAS, base)


def soil_moisture_zone_merge(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the soil topic into its history. Resends keep the device timestamp and are deduplicated."""
    return _store_merged(spark, data_dir, SOIL, base)


def share_merge_tables(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Merge the retained deliveries one at a time, summarizing after each what an external reader sees in each table.

    The reader loads the table path as plain Parquet, with no filtering. ``avg_value`` is the mean of
    the finite values of the family's first measure. ``base`` must not already contain merge tables.
    """
    base, zones = base or create_scratch_dir(spark), _materialize_zone_lookup(
        spark, data_dir
    )
    schema = "batch_no int, event_date date, row_count bigint, sensors bigint, unzoned_rows bigint, avg_value double"
    # Cap partition discovery parallelism: one task per hourly directory costs far more than the listing itself.
    parallelism = spark.conf.get("spark.sql.shuffle.partitions")
    reader_session = clone_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )

    def merge_and_summarize(family: Family) -> DataFrame:
        summary_table = AppendTable(
            spark, table_path(base, f"{family.merge_table}_sightings"), schema
        )
        measure = family.measure_names[0]

        def start_query(feed: Feed, trigger: Trigger) -> StreamingQuery:
            tables = FamilyTables(feed.spark, family, base)
            tables.create_merged(read_history(spark, data_dir, family))
            return tables.start_merge(feed, zones, trigger)

        def write_summary(batch_no: int) -> None:
            snapshot = reader_session.read.schema(stored_schema(family)).parquet(
                table_path(base, family.merge_table)
            )
            avg_value = F.avg(F.when(is_finite(measure), F.col(measure))).alias(
                "avg_value"
            )
            by_date = with_event_date(snapshot).groupBy(
                F.lit(batch_no).alias("batch_no"), "event_date"
            )
            summary_table.write(
                by_date.agg(*_count_aggregates(), avg_value),
                summary_table.next_batch_id(),
            )

        replay_deliveries(spark, data_dir, family, start_query, write_summary)
        return summary_table.read()

    return union_families(
        dict(
            zip(FAMILIES, run_per_family_in_parallel(merge_and_summarize, FAMILIES))
        ).get
    )


def _materialize_zone_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    return zone_lookup(read_listings(spark, data_dir)).stored()


def _count_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT sensor_id) AS sensors"),
        F.expr("count_if(zone_code IS NULL) AS unzoned_rows"),
    ]


def _summarize_by_topic_and_date(readings: DataFrame) -> DataFrame:
    return readings.groupBy("topic", "event_date").agg(
        *_count_aggregates(),
        F.expr("min(event_time) AS first_event_time"),
        F.expr("max(event_time) AS last_event_time"),
    )


def _store_raw(
    spark: SparkSession, data_dir: str, family: Family, base: str | None
) -> DataFrame:
    tables = FamilyTables(spark, family, base or create_scratch_dir(spark))
    await_all(
        [
            tables.start_raw(
                create_archive_feed(spark, data_dir),
                _materialize_zone_lookup(spark, data_dir),
            )
        ]
    )
    return tables.read_raw().drop("event_date")


def _store_merged(
    spark: SparkSession, data_dir: str, family: Family, base: str | None
) -> DataFrame:
    tables = FamilyTables(spark, family, base or create_scratch_dir(spark))
    tables.create_merged(read_history(spark, data_dir, family))
    await_all(
        [
            tables.start_merge(
                create_archive_feed(spark, data_dir),
                _materialize_zone_lookup(spark, data_dir),
            )
        ]
    )
    return tables.read_merged().drop("event_date")
