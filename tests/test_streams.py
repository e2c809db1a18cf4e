"""Tests for topics, sinks and watermarks, using short sequences of synthetic messages."""

import re
import shutil
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from furrow.families import CLIMATE, GAS, SOIL
from furrow.limits import MAX_BATCH_BYTES, MAX_BROADCAST_BYTES, SMALL_FILE_BYTES
from furrow.operators.validation import with_payload_text
from furrow.operators.zones import zone_lookup
from furrow.session import CLUSTER_DEFAULTS
from furrow.sources.registry import extract_listings, read_documents
from furrow.sources.tables import (
    ENVELOPE_SCHEMA,
    OUTGOING_SCHEMA,
    read_known_sensors,
    read_messages,
    registry_path,
)
from furrow.sources.topics import (
    LATEST,
    Archive,
    FileBroker,
    KafkaBroker,
    from_kafka_records,
    to_kafka_records,
)
from furrow.streaming import (
    daily_climate,
    ingest,
    metrics,
    monitor,
    resends,
    senders,
    transport,
)
from furrow.streaming.feeds import Feed, replay_deliveries
from furrow.streaming.ingest import FamilyTables, StorageLayout
from furrow.streaming.sinks import (
    Trigger,
    await_all,
    drain_to_table,
    start_foreach_batch,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.fleets import (
    at,
    document,
    known_sensors,
    make_listing,
    write_delivery,
    write_fleet,
)

# Each batch maps time of day to a value for a single sensor. The watermark passes 11:00 after the second batch.
INPUT_BATCHES = [
    {"10:10": 10, "10:20": 20},
    {"10:50": 60, "11:06": 5},
    {"10:30": 110, "11:10": 7},
    {"10:40": 1000, "11:01": 9},
]


class StreamHarness:
    """Set up a file-backed broker, registry and output directory, with helpers to deliver test messages."""

    def __init__(self, spark, folder):
        registry = [(0, document({1: [make_listing(1)]}))]
        data_dir = write_fleet(
            folder / "data", known_sensors=known_sensors(2), zone_registry=registry
        )
        self.registry = registry_path(data_dir)
        self.base = str(folder / "base")
        self.checkpoint = str(folder / "checkpoint")
        self.broker = FileBroker(spark, str(folder / "topics"))
        self.feed = Feed(self.broker, read_known_sensors(spark, data_dir))

    def deliver(self, family, records) -> None:
        batch_no = len(self.broker.deliveries(family.topic))
        write_delivery(
            self.broker.delivery_path(family.topic, batch_no),
            10_000 * batch_no,
            records,
        )

    def deliver_values(self, family, values: dict, strays: int = 0) -> None:
        num_measures = len(family.measures)
        records = [
            (f"sensor1,{f'{value},' * num_measures}{at(time)}", at(time))
            for time, value in values.items()
        ]
        self.deliver(family, records + [("rogue,1", at("09:00"))] * strays)


@pytest.fixture
def farm(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_monitor_averages_per_batch_and_counts_unknown_sensor_messages_once(
    spark, farm, capsys
):
    for unknown_count, values in enumerate(INPUT_BATCHES):
        farm.deliver_values(CLIMATE, values, unknown_count)
        monitor.run_monitor(farm.feed, farm.registry, farm.checkpoint, farm.base)

    expected_means = [
        (0, 10, 15.0),
        (1, 10, 60.0),
        (1, 11, 5.0),
        (2, 10, 110.0),
        (2, 11, 7.0),
        (3, 10, 1000.0),
        (3, 11, 9.0),
    ]
    assert_same_rows(
        monitor.read_batch_averages(spark, farm.base),
        [
            (batch_no, "Sensor1", at(f"{hour}:00"), at(f"{hour + 1}:00"), mean)
            for batch_no, hour, mean in expected_means
        ],
    )
    output = capsys.readouterr().out
    assert re.findall(r"unknown sensors so far: (\d+)", output) == ["0", "1", "3", "6"]
    assert "Zone 1" in output.partition("Batch 3, with zones")[2]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_DEFAULTS], ids=["state on the heap", "state in RocksDB"]
)
def test_closed_hourly_window_is_emitted_once_across_restarts(
    spark, farm, configure, settings
):
    configure(settings)

    def run_batch(values: dict) -> list[tuple]:
        farm.deliver_values(GAS, values)
        await_all(
            [metrics.start_closed_means(farm.feed.readings(GAS), ["co2"], farm.base)]
        )
        return sorted(
            collect_rows(
                metrics.read_closed_means(spark, farm.base, ["co2"]).select(
                    "window_start", "avg_value"
                )
            )
        )

    assert run_batch({"10:10": 10, "11:04": 4}) == []
    assert run_batch({"10:20": 20, "11:05": 6}) == [(at("10:00"), 15)]
    assert run_batch({"10:30": 1000, "12:05": 1}) == [
        (at("10:00"), 15),
        (at("11:00"), 5),
    ]


def test_late_readings_are_filtered_by_previous_batch_watermark(spark, tmp_path):
    readings = [
        (batch_no, time, value)
        for batch_no, values in enumerate(INPUT_BATCHES)
        for time, value in values.items()
    ]
    rows = [
        (n, 0, None, f"sensor1,0,{value},x", at(time), batch_no)
        for n, (batch_no, time, value) in enumerate(readings)
    ]
    data_dir = write_fleet(
        tmp_path, known_sensors=known_sensors(1), temperature_humidity_messages=rows
    )

    updates_df = metrics.stream_metric_updates(spark, data_dir).select(
        "batch_no", "window_start", "avg_humidity"
    )
    expected_means = [
        (0, 10, 15.0),
        (1, 10, 30.0),
        (1, 11, 5.0),
        (2, 10, 50.0),
        (2, 11, 6.0),
        (3, 11, 7.0),
    ]
    assert_same_rows(
        updates_df,
        [(batch_no, at(f"{hour}:00"), mean) for batch_no, hour, mean in expected_means],
    )

    closed_windows_df = metrics.stream_metric_agg(
        spark, data_dir, ["humidity"], length="20 minutes", lateness="30 minutes"
    )
    assert_same_rows(
        closed_windows_df.select("window_start", "avg_value"),
        [(at("10:00"), 10.0), (at("10:20"), 65.0)],
    )


@pytest.mark.parametrize(
    "mode, hours_printed",
    [("complete", [2, 2]), ("update", [2, 1]), ("append", [1, 0])],
)
def test_console_sink_respects_output_mode(farm, mode, hours_printed):
    for values, expected_count in zip(
        ({**INPUT_BATCHES[0], **INPUT_BATCHES[1]}, {"11:10": 7}), hours_printed
    ):
        farm.deliver_values(GAS, values)
        query = metrics.start_co2_console(
            farm.feed.readings(GAS), farm.checkpoint, mode
        )
        await_all([query])
        assert (
            sum(progress.sink.numOutputRows for progress in query.recentProgress)
            == expected_count
        )


def test_console_sink_does_not_truncate_values(spark, farm):
    jvm = spark._jvm
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    farm.deliver_values(GAS, {"10:10": 0, "10:20": 0, "10:30": 0.0001})
    original_stdout = console.out()
    console.setOutDirect(jvm.java.io.PrintStream(buffer, True))
    try:
        await_all([metrics.start_co2_console(farm.feed.readings(GAS), farm.checkpoint)])
    finally:
        console.setOutDirect(original_stdout)
    assert re.search(r"\|3 +\|3\.3333333333333335E-5\|", buffer.toString())


def test_merge_rewrites_only_affected_hour_partitions_as_plain_parquet(spark, farm):
    zones = zone_lookup(extract_listings(read_documents(spark, farm.registry)))
    files_per_batch = []
    for values in ({"10:10": 500, "11:10": 600, "11:20": 700}, {"11:10": 550}):
        farm.deliver_values(GAS, values, strays=1)
        tables = FamilyTables(spark, GAS, farm.base)
        await_all([tables.start_merge(farm.feed, zones)])
        files_per_batch.append(sorted(Path(tables.merged.path).rglob("*.parquet")))
    expected = [
        (at("10:10"), 500.0, 1),
        (at("11:10"), 550.0, 1),
        (at("11:20"), 700.0, 1),
    ]
    assert_same_rows(
        spark.read.parquet(f"{farm.base}/co2_zone_merge").select(
            "event_time", "co2", "zone_code"
        ),
        expected,
    )
    assert [
        before == after for before, after in zip(*files_per_batch, strict=True)
    ] == [True, False]
    with pytest.raises(ValueError, match="not laid out by event_date"):
        FamilyTables(
            spark, GAS, farm.base, StorageLayout(merge_by_date=True)
        ).read_merged()


@pytest.mark.parametrize(
    "settings",
    [{}, {SMALL_FILE_BYTES.key: 0}, {MAX_BROADCAST_BYTES.key: -1}],
    ids=["small", "large files", "large fleet"],
)
def test_merge_reads_each_message_once_regardless_of_payload(
    spark, farm, configure, settings
):
    configure(settings)
    zones = zone_lookup(extract_listings(read_documents(spark, farm.registry)))
    tables = FamilyTables(spark, CLIMATE, farm.base)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    deliveries = [
        [
            "sensor1,30,50,x",
            "sensor1,30,50,x",
            "sensor2,NaN,1,x",
            "sensor2,7,2,x",
            None,
            "",
        ],
        [],
        [None, "rogue,1,1,x", "sensor1,warm,1,x"],
        ["sensor1,20,40,x", "sensor1,20,45,x"],
    ]
    for payloads in deliveries:
        farm.deliver(CLIMATE, [(payload, at("10:10")) for payload in payloads])
        query = tables.start_merge(farm.feed, zones)
        await_all([query])
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            payloads
        )

    merged_df = tables.read_merged().select("sensor_id", "humidity", "zone_code")
    assert_same_rows(merged_df, [("Sensor1", 45.0, 1), ("Sensor2", 1.0, None)])
    outcomes_df = tables.outcomes.read().groupBy("outcome").sum("count")
    assert_same_rows(outcomes_df, [("ok", 6), ("unknown_sensor", 4), ("bad_number", 1)])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_micro_batches_do_not_reparse_registry(spark, awkward_data, monkeypatch):
    started_queries = []
    monkeypatch.setattr(
        ingest,
        "await_all",
        lambda queries: (started_queries.extend(queries), await_all(started_queries)),
    )
    ingest.raw_co2_zone(spark, awkward_data)
    plan = started_queries[0]._jsq.explainInternal(False)
    assert "zone_code" in plan and "json_text" not in plan


def test_daily_climate_processes_rows_appended_after_query_start(spark, farm):
    tables = FamilyTables(spark, CLIMATE, farm.base)
    zones = zone_lookup(extract_listings(read_documents(spark, farm.registry)))
    await_all([tables.start_raw(farm.feed, zones)])
    daily_query = daily_climate.start_daily_climate(
        tables.follow_raw(), farm.base, Trigger("0 seconds")
    )
    try:
        for values in ({"10:10": 10, "11:10": 30}, {"10:10": 10, "10:20": 20}):
            farm.deliver_values(CLIMATE, values)
            await_all([tables.start_raw(farm.feed, zones)])
            daily_query.processAllAvailable()
    finally:
        daily_query.stop()
    assert_same_rows(
        daily_climate.read_daily_climate(spark, farm.base),
        [(1, at("10:00").date(), 3, 2, 22.5, 15.0, 30.0)],
    )


def test_new_checkpoint_is_rejected_even_after_single_empty_batch(farm):
    farm.deliver_values(CLIMATE, {})
    monitor.run_monitor(farm.feed, farm.registry, farm.checkpoint, farm.base)
    farm.deliver_values(CLIMATE, INPUT_BATCHES[1])
    with pytest.raises(StreamingQueryException, match="another streaming query"):
        monitor.run_monitor(
            farm.feed, farm.registry, farm.checkpoint + "-new", farm.base
        )


def test_sink_table_with_missing_checkpoint_is_rejected(farm):
    farm.deliver_values(GAS, INPUT_BATCHES[0])
    drain_to_table(farm.feed.messages(GAS), farm.base)
    shutil.rmtree(farm.base + "_chk")
    with pytest.raises(RuntimeError, match="another streaming query"):
        drain_to_table(farm.feed.messages(GAS), farm.base)


def test_backlog_is_processed_in_bounded_batches(farm, configure):
    configure({MAX_BATCH_BYTES.key: 1})
    for values in INPUT_BATCHES:
        farm.deliver_values(GAS, values)
    batch_sizes = []
    await_all(
        [
            start_foreach_batch(
                farm.feed.messages(GAS),
                farm.checkpoint,
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
            )
        ]
    )
    assert batch_sizes == [2, 2, 2, 2]


def test_deduplication_keeps_late_new_readings_and_drops_late_duplicates(spark, farm):
    for values in ({"10:00": 1}, {"23:00": 2}, {"10:00": 1, "10:30": 3}):
        farm.deliver_values(SOIL, values)
        await_all(
            [resends.start_deduplication(farm.feed.readings(SOIL), SOIL, farm.base)]
        )
    deduplicated_df = (
        resends.distinct_readings_table(spark, SOIL, farm.base).read().drop("sensor_id")
    )
    assert_same_rows(
        deduplicated_df, [(at("10:00"), 1.0), (at("10:30"), 3.0), (at("23:00"), 2.0)]
    )


def test_finds_heavy_hitter_with_bounded_counters(spark, farm):
    for batch_no in range(4):
        sender_ids = ["flood"] * (10 if batch_no < 3 else 90) + [
            f"once-{batch_no}-{n}" for n in range(120)
        ]
        farm.deliver(CLIMATE, [(sender_id, at("10:00")) for sender_id in sender_ids])
        await_all(
            [
                senders.start_sender_counters(
                    farm.feed.messages(CLIMATE), farm.base, counters=20
                )
            ]
        )
        counters_df = senders.counters_table(spark, farm.base).read()
        assert counters_df.count() <= 20
    [(sender_id, estimate, is_known, total)] = collect_rows(
        senders.find_heavy_hitters(counters_df, farm.feed.known, share=0.2)
    )
    assert (sender_id, is_known, total) == ("flood", False, 600)
    assert 120 <= estimate <= 120 + 600 / 20


@pytest.mark.parametrize(
    "backlog", [[], ["before subscribing"]], ids=["empty topic", "backlog"]
)
def test_latest_offset_skips_backlog_but_reads_messages_sent_during_downtime(
    farm, backlog
):
    for payloads in (backlog, ["while down"], [], ["later"]):
        if payloads:
            farm.deliver(GAS, [(payload, at("10:00")) for payload in payloads])
        stream_df = transport.decoded_stream(
            farm.broker, GAS.topic, LATEST, bookmarks=farm.checkpoint
        )
        output_df = drain_to_table(stream_df, farm.base)
    assert_same_rows(output_df.select("payload_text"), [("while down",), ("later",)])


def test_stream_started_on_empty_topic_receives_later_messages(farm):
    received = []
    stream_df = with_payload_text(farm.broker.subscribe(GAS.topic)).select(
        "batch_no", "payload_text"
    )
    query = start_foreach_batch(
        stream_df,
        farm.checkpoint,
        lambda batch_df, _: received.extend(collect_rows(batch_df)),
        Trigger("0 seconds"),
    )
    try:
        for payload in ("first", "second"):
            message_sql = f"SELECT 'co2' AS topic, '' AS msg_key, binary('{payload}') AS payload, now() AS record_time"
            farm.broker.publish(stream_df.sparkSession.sql(message_sql), [GAS.topic])
            query.processAllAvailable()
    finally:
        query.stop()
    assert received == [(0, "first"), (1, "second")]
    assert (
        farm.broker.read(GAS.topic)
        .select("msg_partition", "msg_offset")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize("partition_by", [None, "batch_no"])
def test_archive_reads_table_stored_as_directory(
    spark, awkward_data, tmp_path, partition_by
):
    messages_df = read_messages(spark, awkward_data, GAS)
    messages_df.repartition(2).write.parquet(
        str(tmp_path / "co2_messages.parquet"), partitionBy=partition_by
    )
    output_df = drain_to_table(
        Archive(spark, str(tmp_path)).subscribe(GAS.topic), str(tmp_path / "landed")
    )
    assert_same_rows(output_df, messages_df)


def test_multi_file_delivery_is_replayed_as_single_batch(spark, awkward_data, tmp_path):
    messages_df = read_messages(spark, awkward_data, GAS)
    repartitioned_df = (
        messages_df.filter("batch_no = 2")
        .repartition(5)
        .union(messages_df.filter("batch_no != 2"))
    )
    data_dir, batch_counts = write_fleet(tmp_path), []
    repartitioned_df.write.parquet(f"{data_dir}/co2_messages.parquet", "overwrite")

    def record_counts(batch_df, _):
        batch_counts.append(collect_rows(batch_df.groupBy("batch_no").count()))

    checkpoint = str(tmp_path / "checkpoint")
    replay_deliveries(
        spark,
        data_dir,
        GAS,
        lambda feed, trigger: start_foreach_batch(
            feed.messages(GAS), checkpoint, record_counts, trigger
        ),
    )
    assert batch_counts == [
        [delivery]
        for delivery in sorted(collect_rows(messages_df.groupBy("batch_no").count()))
    ]


def test_streaming_publisher_publishes_once_and_stores_failures(spark, farm, tmp_path):
    source_dir = str(tmp_path / "queue")
    event_time = at("10:00").replace(tzinfo=UTC)
    for rows in (
        [
            (1, "co2", "sensor1", 400.0, None, event_time),
            (2, "c02", "sensor1", 1.0, None, event_time),
        ],
        [],
    ):
        spark.createDataFrame(rows, OUTGOING_SCHEMA).write.parquet(source_dir, "append")
        readings_df = spark.readStream.schema(OUTGOING_SCHEMA).parquet(source_dir)
        await_all([transport.start_publisher(readings_df, farm.broker, farm.base)])
    published_df = with_payload_text(farm.broker.read("co2")).select(
        "msg_key", "payload_text"
    )
    assert collect_rows(published_df) == [
        ("sensor1", "sensor1,400.0,2025-04-11 10:00:00.0")
    ]
    failures_df = transport.read_failures(spark, farm.base)
    assert collect_rows(failures_df.select("reading_id", "failure")) == [
        (2, "invalid_topic")
    ]


def test_streaming_publisher_delivers_after_batch_publish(spark, farm, tmp_path):
    def make_reading_df(value: float):
        return spark.createDataFrame(
            [(1, "co2", "sensor1", value, None, at("10:00"))], OUTGOING_SCHEMA
        )

    transport.publish(make_reading_df(400.0), farm.broker, farm.base)
    make_reading_df(500.0).write.parquet(source_dir := str(tmp_path / "queue"))
    await_all(
        [
            transport.start_publisher(
                spark.readStream.schema(OUTGOING_SCHEMA).parquet(source_dir),
                farm.broker,
                farm.base,
            )
        ]
    )
    assert_same_rows(
        drain_to_table(farm.feed.readings(GAS).select("co2"), str(tmp_path / "out")),
        [(400.0,), (500.0,)],
    )


def test_query_failure_stops_other_queries_and_propagates(spark, farm):
    def fail(batch_df, batch_id):
        raise RuntimeError("made-up failure")

    farm.deliver_values(GAS, INPUT_BATCHES[0])
    healthy_query = start_foreach_batch(
        farm.feed.messages(GAS), farm.checkpoint, lambda *_: None, Trigger("1 second")
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all(
            [
                healthy_query,
                start_foreach_batch(farm.feed.messages(GAS), farm.base, fail),
            ]
        )
    assert spark.streams.active == []


def test_kafka_records_map_to_envelopes_and_back(spark):
    records_df = spark.sql(
        "SELECT binary('k') AS key, binary('v') AS value, 'co2' AS topic, 3 AS partition, 7L AS offset, now() timestamp"
    )
    envelopes_df = from_kafka_records(records_df)
    assert envelopes_df.dtypes == spark.createDataFrame([], ENVELOPE_SCHEMA).dtypes
    assert collect_rows(
        to_kafka_records(envelopes_df.selectExpr("*", "'co2' AS topic"))
    ) == [("co2", "k", b"v")]
    options = KafkaBroker(
        spark, "broker.example:9092", {"minPartitions": "64"}
    ).subscription("co2", LATEST)
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "co2",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
