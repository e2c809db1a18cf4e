"""Live monitoring: per-micro-batch summaries and counts of messages from unknown sensors."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE
from furrow.functions.clock import HOUR, period_start, add_micros
from furrow.operators.joins import Lookup
from furrow.operators.validation import OK, UNKNOWN_SENSOR, accepted
from furrow.operators.windows import ALLOWED_LATENESS
from furrow.operators.zones import ZONE_COLUMNS, zone_lookup
from furrow.sources.batch_tables import AppendTable
from furrow.sources.console import PREVIEW_ROWS, preview, print_table
from furrow.sources.files import checkpoint_path, create_scratch_dir, table_path
from furrow.sources.registry import load_listings
from furrow.sources.tables import registry_path
from furrow.streaming.feeds import Feed, replay_deliveries
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
)


class UnknownSenderCounter:
    """Track the running total of a batch table's ``unknown_in_batch`` for one run of the query that writes it.

    The total is derived from stored rows, so unlike an accumulator it does not
    double-count messages on task retries, batch replays or restarts.
    """

    def __init__(self, table: AppendTable):
        self.table = table
        self._total: int | None = None

    def before(self, batch_id: int) -> int:
        """Return the total for earlier batches. Only the first batch of a run needs to read the table."""
        if self._total is None:
            self._total = self._sum(self.table.read(before=batch_id)) if batch_id else 0
        return self._total

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, summing its counts as an observed metric, and print the new total."""
        if self.table.has_batch(batch_id):
            unknown_count = self._sum(self.table.read_batch(batch_id))
        else:
            observation = Observation()
            self.table.write(
                df.observe(observation, F.sum("unknown_in_batch").alias("unknown")),
                batch_id,
            )
            unknown_count = observation.get["unknown"] or 0
        self._total = self.before(batch_id) + unknown_count
        print(f"Messages from unknown sensors so far: {self._total}")

    @staticmethod
    def _sum(df: DataFrame) -> int:
        return (
            df.filter("unknown_in_batch > 0")
            .agg(F.sum("unknown_in_batch"))
            .collect()[0][0]
            or 0
        )


def read_batch_averages(spark: SparkSession, base: str) -> DataFrame:
    """Read the per-batch hourly means that the monitor has stored under ``base``."""
    return _extract_hourly_means(_summaries_table(spark, base).read())


def _summaries_table(spark: SparkSession, base: str) -> AppendTable:
    schema = "batch_no int, sensor_id string, window_start timestamp, avg_temperature double, unknown_in_batch bigint"
    return AppendTable(spark, table_path(base, "monitor_summaries"), schema)


def _extract_hourly_means(summaries: DataFrame) -> DataFrame:
    window_end = add_micros("window_start", HOUR).alias("window_end")
    means = summaries.filter("sensor_id IS NOT NULL")
    return means.select(
        "batch_no", "sensor_id", "window_start", window_end, "avg_temperature"
    )


def start_monitor(
    feed: Feed,
    registry: str,
    checkpoint: str,
    base: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Validate, enrich and average each micro-batch of the temperature topic independently.

    An hour that spans batches gets one mean per batch, and late readings are never
    dropped. Every stage is previewed; the means and the unknown-sensor counts are also
    stored under ``base``. Both are computed in a single pass by grouping rejected
    messages under a null ``sensor_id``. Previews read only the first few rows.
    """
    listings = load_listings(feed.spark, registry)
    preview("Zone registry", listings)
    zones = feed.prepared(zone_lookup(listings), CLIMATE)
    summaries = _summaries_table(feed.spark, base)
    unknown_counter = UnknownSenderCounter(summaries)
    group_keys = [
        "batch_no",
        "sensor_id",
        period_start("event_time", HOUR).alias("window_start"),
    ]
    agg_exprs = [
        "avg(temperature) AS avg_temperature",
        f"count_if(outcome = '{UNKNOWN_SENSOR}') AS unknown_in_batch",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = zones.attach(batch_df).withColumn(
            "sensor_id", F.expr(f"if(outcome = '{OK}', sensor_id, NULL)")
        )
        with ThreadPoolExecutor(1) as pool:
            preview_future = pool.submit(
                _collect_preview_rows, accepted(batch_df), zones
            )
            unknown_counter.store(
                enriched_df.groupBy(group_keys).agg(*map(F.expr, agg_exprs)), batch_id
            )
        _print_readings(f"Batch {batch_id}", preview_future.result())
        preview(
            f"Batch {batch_id}, hourly means",
            _extract_hourly_means(summaries.read_batch(batch_id)),
        )

    stream = feed.checked(CLIMATE).select(
        "batch_no", "outcome", *CLIMATE.reading_columns
    )
    stream.printSchema()
    return start_foreach_batch(
        stream.withWatermark("event_time", ALLOWED_LATENESS),
        checkpoint,
        process_batch,
        trigger,
    )


def _collect_preview_rows(readings: DataFrame, zones: Lookup) -> list[Row]:
    """Collect preview rows: a reading id, then the reading and zone columns as strings. Limits before joining."""
    preview_df = (
        readings.coalesce(1)
        .limit(PREVIEW_ROWS)
        .withColumn("reading", F.monotonically_increasing_id())
    )
    string_exprs = (
        f"coalesce(string({name}), 'NULL')"
        for name in CLIMATE.reading_columns + ZONE_COLUMNS
    )
    return (
        zones.attach(preview_df).selectExpr("reading", *string_exprs).take(PREVIEW_ROWS)
    )


def _print_readings(title: str, rows: list[Row]) -> None:
    columns = CLIMATE.reading_columns
    print_table(
        f"{title}, readings",
        columns,
        {reading_id: cells[: len(columns)] for reading_id, *cells in rows}.values(),
    )
    print_table(
        f"{title}, with zones", columns + ZONE_COLUMNS, (cells for _, *cells in rows)
    )


def run_monitor(
    feed: Feed,
    registry: str,
    checkpoint: str,
    base: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Start the monitor and block until the query finishes or fails."""
    await_all([start_monitor(feed, registry, checkpoint, base, trigger)])


def unknown_counts_table(spark: SparkSession, base: str) -> AppendTable:
    schema = (
        "batch_no int, messages bigint, unknown_in_batch bigint, unknown_total bigint"
    )
    return AppendTable(spark, table_path(base, "unknown_counts"), schema)


def start_unknown_counter(
    senders: DataFrame, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Store and print the running total of messages from unknown sensors after each batch."""
    table = unknown_counts_table(senders.sparkSession, base)
    unknown_counter = UnknownSenderCounter(table)

    def count_unknown_messages(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.selectExpr(
            "max(batch_no) AS batch_no",
            "count(*) AS messages",
            "count_if(NOT known) AS unknown_in_batch",
            f"count_if(NOT known) + {unknown_counter.before(batch_id)} AS unknown_total",
        )
        unknown_counter.store(counts, batch_id)

    return start_foreach_batch(
        senders.select("batch_no", "known"),
        table.checkpoint,
        count_unknown_messages,
        trigger,
    )


def per_batch_hourly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the retained deliveries and return every batch's hourly mean temperatures."""
    base = create_scratch_dir(spark)
    registry = registry_path(data_dir)
    checkpoint = checkpoint_path(table_path(base, "monitor"))
    replay_deliveries(
        spark,
        data_dir,
        CLIMATE,
        lambda feed, trigger: start_monitor(feed, registry, checkpoint, base, trigger),
    )
    return read_batch_averages(spark, base)


def unknown_sensor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and running total of messages from unknown sensors for each retained delivery."""
    base = create_scratch_dir(spark)
    replay_deliveries(
        spark,
        data_dir,
        CLIMATE,
        lambda feed, trigger: start_unknown_counter(
            feed.senders(CLIMATE), base, trigger
        ),
    )
    return unknown_counts_table(spark, base).read()


def micro_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of the micro-batches passed to ``foreachBatch``: their ids, row counts and event-time ranges."""
    schema = "micro_batch bigint, batch_no int, readings bigint, first_event_time timestamp, last_event_time timestamp"
    log = AppendTable(spark, table_path(create_scratch_dir(spark), "batch_log"), schema)

    def log_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary = batch_df.groupBy("batch_no").agg(
            F.expr("count(*) AS readings"),
            F.expr("min(event_time) AS first_event_time"),
            F.expr("max(event_time) AS last_event_time"),
        )
        log.write(summary.selectExpr(f"{batch_id}L AS micro_batch", "*"), batch_id)

    def start_query(feed: Feed, trigger: Trigger) -> StreamingQuery:
        return start_foreach_batch(
            feed.readings(CLIMATE).select("batch_no", "event_time"),
            log.checkpoint,
            log_batch,
            trigger,
        )

    replay_deliveries(spark, data_dir, CLIMATE, start_query)
    return log.read()
