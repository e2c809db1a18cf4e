"""Streaming jobs as named, restartable services that run on any transport and can share one Spark application."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, FAMILIES, GAS, SOIL, Family
from furrow.operators.zones import primary_zone_lookup, zone_lookup, zone_memberships
from furrow.sources.files import checkpoint_path, table_path
from furrow.sources.registry import load_listings
from furrow.sources.tables import read_history
from furrow.streaming import (
    alerts,
    anomalies,
    change_feed,
    daily_climate,
    dry_heat,
    ingest,
    live_registry,
    metrics,
    monitor,
    resends,
    rollups,
    senders,
    transport,
)
from furrow.streaming.feeds import Feed
from furrow.streaming.sinks import AVAILABLE_NOW, Trigger, await_all, start_table_sink


@dataclass
class Deployment:
    """Shared service configuration. Services store their tables and checkpoints under ``base`` and resume from them.

    If ``from_history`` is set, merge tables that do not exist yet are initialized from historical readings.
    ``output_mode`` applies to the console sink.
    """

    feed: Feed
    data_dir: str
    registry: str
    base: str
    trigger: Trigger = AVAILABLE_NOW
    layout: ingest.StorageLayout = ingest.PARQUET_BY_HOUR
    from_history: bool = False
    output_mode: str = "complete"

    @cached_property
    def listings(self) -> DataFrame:
        """Snapshot of the registry at startup, parsed once rather than in every micro-batch."""
        return load_listings(self.feed.spark, self.registry)

    def history(self, family: Family) -> DataFrame:
        return read_history(self.feed.spark, self.data_dir, family)

    def path(self, table: str) -> str:
        return table_path(self.base, table)


Queries = Iterator[StreamingQuery]


def _start_monitor_service(on: Deployment) -> Queries:
    """Print each temperature batch's readings, zones, hourly means and the unknown-sensor total."""
    yield monitor.start_monitor(
        on.feed, on.registry, checkpoint_path(on.path("monitor")), on.base, on.trigger
    )


def _start_ingest_service(on: Deployment) -> Queries:
    """Ingest readings into the raw and merge tables of all sensor families."""
    if on.from_history:
        for family in FAMILIES:
            ingest.FamilyTables(
                on.feed.spark, family, on.base, on.layout
            ).create_merged(on.history(family))
    yield from ingest.start_ingest(
        on.feed, zone_lookup(on.listings), on.base, on.trigger, on.layout
    )


def _start_daily_climate_service(on: Deployment) -> Queries:
    """Stream from the raw temperature table written by ``ingest`` and maintain daily temperatures per zone."""
    raw_df = ingest.FamilyTables(
        on.feed.spark, CLIMATE, on.base, on.layout
    ).follow_raw()
    yield daily_climate.start_daily_climate(raw_df, on.base, on.trigger)


def _start_refreshing_ingest_service(on: Deployment) -> Queries:
    """Store temperature readings enriched with zones, picking up changes to the registry."""
    yield live_registry.start_refreshing_ingest(
        on.feed.readings(CLIMATE), CLIMATE, on.registry, on.base, on.trigger
    )


def _start_quarantine_service(on: Deployment) -> Queries:
    """Write every rejected message and its rejection reason to the quarantine table."""
    yield start_table_sink(
        transport.rejected_stream(on.feed),
        on.path(transport.QUARANTINE_TABLE),
        on.trigger,
    )


def _start_deduplication_service(on: Deployment) -> Queries:
    """Deduplicate the stream of soil readings."""
    yield resends.start_deduplication(
        on.feed.readings(SOIL), SOIL, on.base, trigger=on.trigger
    )


def _start_change_feed_service(on: Deployment) -> Queries:
    """Upsert CO2 readings into the history and log every insert and update."""
    yield change_feed.start_change_feed(
        on.feed.readings(GAS), on.history(GAS), on.base, on.trigger
    )


def _start_closed_means_service(on: Deployment) -> Queries:
    """Store each sensor's hourly mean of every measure once the window closes."""
    for family in FAMILIES:
        yield metrics.start_closed_means(
            on.feed.readings(family), family.measure_names, on.base, trigger=on.trigger
        )


def _start_humidity_updates_service(on: Deployment) -> Queries:
    """Log each sensor's running hourly mean humidity whenever it changes."""
    yield metrics.start_mean_updates(
        on.feed.readings(CLIMATE), "humidity", on.base, trigger=on.trigger
    )


def _start_co2_console_service(on: Deployment) -> Queries:
    """Print the fleet's hourly CO2 mean."""
    checkpoint = checkpoint_path(on.path("co2_console"))
    yield metrics.start_co2_console(
        on.feed.readings(GAS), checkpoint, on.output_mode, on.trigger
    )


def _start_rollups_service(on: Deployment) -> Queries:
    """Maintain hourly aggregates per sensor, sliding-window means per zone and each sensor's latest reading."""
    readings_df = on.feed.readings(CLIMATE)
    yield rollups.start_hourly_table(readings_df, on.base, on.trigger)
    memberships = on.feed.prepared(zone_memberships(on.listings).stored(), CLIMATE)
    yield rollups.start_zone_windows(
        readings_df, memberships, on.base, trigger=on.trigger
    )
    yield rollups.start_latest_readings(on.feed, on.base, on.trigger)


def _start_alerts_service(on: Deployment) -> Queries:
    """Log temperature sensor inactivity alerts and CO2 ventilation alarms."""
    yield alerts.start_silence_alerts(
        on.feed.readings(CLIMATE), on.base, trigger=on.trigger
    )
    yield alerts.start_co2_alarms(on.feed.readings(GAS), on.base, trigger=on.trigger)


def _start_anomalies_service(on: Deployment) -> Queries:
    """Compute temperature and humidity anomaly scores against each sensor's history."""
    yield anomalies.start_climate_scoring(
        on.feed.readings(CLIMATE), on.history(CLIMATE), on.base, on.trigger
    )


def _start_dry_heat_service(on: Deployment) -> Queries:
    """Join dry soil readings to their zone's recent air temperature."""
    soil_df = on.feed.readings(SOIL)
    climate_df = on.feed.readings(CLIMATE)
    zones = on.feed.prepared(primary_zone_lookup(on.listings).stored(), CLIMATE)
    yield dry_heat.start_dry_heat_join(soil_df, climate_df, zones, on.base, on.trigger)


def _start_senders_service(on: Deployment) -> Queries:
    """Count unknown senders, record their activity bursts and find high-volume IDs on the temperature topic."""
    yield monitor.start_unknown_counter(on.feed.senders(CLIMATE), on.base, on.trigger)
    yield senders.start_unknown_activity(on.feed.senders(CLIMATE), on.base, on.trigger)
    yield senders.start_sender_counters(
        on.feed.messages(CLIMATE), on.base, trigger=on.trigger
    )


SERVICES: dict[str, Callable[[Deployment], Queries]] = {
    "monitor": _start_monitor_service,
    "ingest": _start_ingest_service,
    "daily_climate": _start_daily_climate_service,
    "refreshing_ingest": _start_refreshing_ingest_service,
    "quarantine": _start_quarantine_service,
    "drop_resends": _start_deduplication_service,
    "change_feed": _start_change_feed_service,
    "closed_means": _start_closed_means_service,
    "humidity_updates": _start_humidity_updates_service,
    "co2_console": _start_co2_console_service,
    "rollups": _start_rollups_service,
    "alerts": _start_alerts_service,
    "anomalies": _start_anomalies_service,
    "dry_heat": _start_dry_heat_service,
    "senders": _start_senders_service,
}


def run_services(names: Iterable[str], deployment: Deployment) -> None:
    """Run the named services concurrently and await termination. The first failure stops them all and is raised."""
    await_all(
        query for name in dict.fromkeys(names) for query in SERVICES[name](deployment)
    )
