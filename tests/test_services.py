"""Running all services together, with a restart per batch and one simulated crash, matches an uninterrupted run."""

from pathlib import Path

import pytest
from furrow.families import CLIMATE, FAMILIES, GAS, SOIL
from furrow.services import SERVICES, Deployment, run_services
from furrow.sources.tables import (
    MESSAGE_KEY,
    read_known_sensors,
    read_messages,
    registry_path,
)
from furrow.sources.topics import FileBroker
from furrow.streaming import (
    alerts,
    anomalies,
    change_feed,
    dry_heat,
    monitor,
    resends,
    rollups,
    senders,
    transport,
)
from furrow.streaming.daily_climate import read_daily_climate
from furrow.streaming.feeds import Feed
from furrow.streaming.ingest import FamilyTables
from furrow.streaming.live_registry import live_zoned_table
from tests.comparing import assert_same_rows, fetch_sql_rows


def table(open_table, *drop_columns: str):
    return (
        lambda spark, base: open_table(spark, base)
        .read()
        .drop("event_hour", *drop_columns)
    )


def make_raw_reader(family):
    return (
        lambda spark, base: FamilyTables(spark, family, base)
        .read_raw()
        .drop("event_date")
    )


def merged(family):
    return (
        lambda spark, base: FamilyTables(spark, family, base)
        .read_merged()
        .drop("event_date")
    )


# Readers for the services' output tables, keyed by the job that computes the same result in a single run.
TABLE_READERS = {
    **{family.raw_table: make_raw_reader(family) for family in FAMILIES},
    **{family.merge_table: merged(family) for family in FAMILIES},
    "per_batch_hourly_avg": monitor.read_batch_averages,
    "stream_daily_climate_from_raw": read_daily_climate,
    "unknown_sensor_count": table(monitor.unknown_counts_table),
    "quarantine_rejected_messages": lambda spark, base: spark.read.parquet(
        f"{base}/{transport.QUARANTINE_TABLE}"
    ),
    "stream_drop_resends": lambda spark, base: resends.distinct_readings_table(
        spark, SOIL, base
    ).read(),
    "merge_change_feed": table(change_feed.co2_changes_table),
    "incremental_hourly_table": table(rollups.hourly_table),
    "stream_zone_sliding_avg": table(rollups.zone_windows_table),
    "stream_latest_readings": table(rollups.latest_table, "record_time", *MESSAGE_KEY),
    "stream_silence_alerts": table(alerts.silence_alerts_table),
    "stream_co2_alarms": table(alerts.co2_alarms_table),
    "stream_dry_soil_heat_join": table(dry_heat.dry_heat_table),
    "stream_unknown_sender_sessions": lambda *args: senders.sessionize(
        senders.activity_table(*args).read()
    ),
}


def delete_last_checkpoint_commits(base_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in base_dir.glob("*_chk/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def base(spark, awkward_data, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("base")
    broker = FileBroker(spark, str(tmp_path_factory.mktemp("topics")))
    feed = Feed(broker, read_known_sensors(spark, awkward_data))
    deployment = Deployment(
        feed,
        awkward_data,
        registry_path(awkward_data),
        str(base_dir),
        from_history=True,
    )
    batches = sorted(
        fetch_sql_rows(awkward_data, "SELECT DISTINCT batch_no FROM all_messages")
    )
    for index, (batch_no,) in enumerate(batches):
        for family in FAMILIES:
            batch_df = (
                read_messages(spark, awkward_data, family)
                .filter(f"batch_no = {batch_no}")
                .drop("batch_no")
            )
            batch_df.write.parquet(broker.delivery_path(family.topic, batch_no))
        run_services(SERVICES, deployment)
        if index == 2:
            delete_last_checkpoint_commits(base_dir)
    run_services(["daily_climate"], deployment)
    return str(base_dir)


def test_every_reading_is_scored_exactly_once(spark, awkward_data, base):
    accepted_sql = f"SELECT msg_partition, msg_offset FROM accepted_readings WHERE topic = '{CLIMATE.topic}'"
    assert_same_rows(
        anomalies.read_climate_scores(spark, base).select(MESSAGE_KEY),
        fetch_sql_rows(awkward_data, accepted_sql),
    )


def test_live_zoned_table_matches_raw_table_when_registry_is_unchanged(spark, base):
    raw_df = TABLE_READERS[CLIMATE.raw_table](spark, base)
    assert_same_rows(
        live_zoned_table(spark, CLIMATE, base).read().select(raw_df.columns), raw_df
    )


def test_change_feed_final_state_matches_merge_table(spark, base):
    values = (
        change_feed.co2_values_table(spark, base).read().select(GAS.reading_columns)
    )
    assert_same_rows(values, merged(GAS)(spark, base).select(values.columns))
