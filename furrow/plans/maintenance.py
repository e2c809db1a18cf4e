"""Table maintenance for the stored readings: backfill, compaction, retention and zone corrections.

Jobs that take a ``base`` write new tables there and read their results back from them; inputs are
never modified. Without a ``base``, the tables only exist for the lifetime of the application.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, CO2, GAS, MEASURE_NAMES, SOIL, SOIL_MOISTURE
from furrow.functions.clock import DAY, period_start
from furrow.operators.joins import Lookup
from furrow.operators.ranking import first_row_per_group
from furrow.operators.zones import ZONE_COLUMNS, listing_order, zone_lookup
from furrow.sources.batch_tables import UpsertTable
from furrow.sources.files import checkpoint_reliably, create_scratch_dir, table_path
from furrow.sources.registry import read_listings
from furrow.sources.retained import read_retained_readings
from furrow.sources.tables import (
    read_all_history,
    read_history,
    stored_schema,
    with_event_date,
    write_table,
)


def reconcile_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored readings with retained messages per topic and date, to find dates that need a backfill.

    Each sensor and event time is counted once. A key present on both sides is ``matching``
    if the maximum values are equal for every measure.
    """
    key_columns = ["topic", "sensor_id", "event_time"]
    stored = read_all_history(spark, data_dir).selectExpr(
        *key_columns, *MEASURE_NAMES, "true AS is_stored"
    )
    retained = read_retained_readings(spark, data_dir).selectExpr(
        *key_columns, *MEASURE_NAMES, "false AS is_stored"
    )
    match_conditions = (
        f"max(if(is_stored, {name}, NULL)) <=> max(if(is_stored, NULL, {name}))"
        for name in MEASURE_NAMES
    )
    state_expr = f"""
        CASE WHEN every(is_stored) THEN 'only_stored'
             WHEN NOT any(is_stored) THEN 'only_sent'
             WHEN {" AND ".join(match_conditions)} THEN 'matching'
             ELSE 'differing' END AS state
    """
    reconciled = with_event_date(
        stored.union(retained).groupBy(key_columns).agg(F.expr(state_expr))
    )
    count_exprs = (
        f"count_if(state = '{name}') AS {name}"
        for name in ("matching", "differing", "only_stored", "only_sent")
    )
    return reconciled.groupBy("topic", "event_date").agg(*map(F.expr, count_exprs))


def backfill_stored_day(
    spark: SparkSession,
    data_dir: str,
    date: str = "2025-04-11",
    base: str | None = None,
) -> DataFrame:
    """Backfill one date partition of the CO2 table from retained messages, and return statistics for every date.

    The table is created from the history if it does not exist. The backfill itself is
    idempotent, and neither reads nor rewrites other partitions.
    """
    date = datetime.date.fromisoformat(date).isoformat()
    path = table_path(base or create_scratch_dir(spark), "co2_readings")
    table = UpsertTable(
        spark, path, f"{stored_schema(GAS)}, event_date date", "event_date"
    )
    table.create(with_event_date(read_history(spark, data_dir, GAS)))

    readings = read_retained_readings(spark, data_dir, [GAS])
    enriched = zone_lookup(read_listings(spark, data_dir)).attach(
        readings.select(GAS.reading_columns)
    )
    table.replace_partition(with_event_date(enriched), date)

    return (
        table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.count_if(F.isnull("zone_code")).alias("unzoned_rows"),
            F.avg(CO2.if_plausible()).alias("avg_co2"),
        )
    )


def compact_history(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Deduplicate the temperature history into a date-partitioned table, recording each row's count in ``copies``.

    Rebalancing by date coalesces a small partition into one file and splits a large one into
    files of the advisory size. Raises if the new table does not account for every input row.
    """
    history = read_history(spark, data_dir, CLIMATE)
    deduplicated = with_event_date(
        history.groupBy(history.columns).agg(F.count("*").alias("copies"))
    )
    rebalanced = deduplicated.hint("rebalance", "event_date").sortWithinPartitions(
        "event_date", "sensor_id", "event_time"
    )
    compacted = write_table(
        rebalanced,
        table_path(base or create_scratch_dir(spark), "compacted_history"),
        "event_date",
    )

    actual_count = compacted.agg(F.sum("copies")).first()[0] or 0
    expected_count = history.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the compacted table accounts for {actual_count} of {expected_count} rows"
        )
    return compacted.select(*history.columns, "event_date", "copies")


def history_retention(
    spark: SparkSession, data_dir: str, retention_days: int = 7, base: str | None = None
) -> DataFrame:
    """Retain recent raw soil readings and roll up older ones into one summary per sensor and day.

    The cutoff is midnight, ``retention_days`` before the latest reading's date.
    """
    base = base or create_scratch_dir(spark)
    history = read_history(spark, data_dir, SOIL)
    latest_day_micros = (
        history.agg(F.unix_micros(period_start("max(event_time)", DAY))).first()[0] or 0
    )
    is_expired = F.col("event_time") < F.timestamp_micros(
        F.lit(latest_day_micros - retention_days * DAY)
    )

    plausible_moisture = SOIL_MOISTURE.if_plausible()
    summaries = (
        history.filter(is_expired)
        .groupBy("sensor_id", period_start("event_time", DAY).alias("period_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(plausible_moisture).alias("min_value"),
            F.avg(plausible_moisture).alias("avg_value"),
            F.max(plausible_moisture).alias("max_value"),
        )
    )
    daily = write_table(summaries, table_path(base, "soil_moisture_daily"))
    raw = write_table(
        with_event_date(history.filter(~is_expired)),
        table_path(base, "soil_moisture_raw"),
        "event_date",
    )
    return daily.selectExpr("'daily' AS tier", "*").union(
        raw.selectExpr(
            "'raw'",
            "sensor_id",
            "event_time",
            "1L",
            "soil_moisture",
            "soil_moisture",
            "soil_moisture",
        )
    )


def rezone_history(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Update each temperature reading's zone columns from its sensor's first listing, unless they match a listing.

    Readings from unlisted sensors are left unchanged; ``changed`` flags the corrected rows.
    """
    history = read_history(spark, data_dir, CLIMATE)
    listings = checkpoint_reliably(
        read_listings(spark, data_dir).select("sensor_id", *ZONE_COLUMNS).distinct()
    )
    # Use a struct as the join key so that zone columns are matched with null-safe equality.
    stored_zone = F.struct(*ZONE_COLUMNS).alias("stored_zone")
    valid_zone_lookup = Lookup(
        listings.select("sensor_id", stored_zone, F.lit(True).alias("valid")),
        "sensor_id",
        "stored_zone",
    )
    first_listings = first_row_per_group(
        listings, ["sensor_id"], listing_order()
    ).select("sensor_id", stored_zone.alias("first_zone"))

    joined = Lookup(first_listings, "sensor_id").attach(
        valid_zone_lookup.attach(history.select(*CLIMATE.reading_columns, stored_zone))
    )
    corrected = (
        joined.withColumn("changed", F.expr("first_zone IS NOT NULL AND valid IS NULL"))
        .withColumn("zone", F.expr("if(changed, first_zone, stored_zone)"))
        .select(*CLIMATE.reading_columns, "zone.*", "changed")
    )
    return write_table(
        corrected, table_path(base or create_scratch_dir(spark), "rezoned_history")
    )
