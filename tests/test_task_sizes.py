"""Sort and window partition counts scale with input size without changing results. All readings are synthetic."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from furrow.limits import MAX_GROUP_ROWS, MAX_TASK_ROWS
from furrow.operators.series import Series
from furrow.plans import health
from furrow.streaming.dry_heat import with_recent_heat
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from tests.fleets import START, write_fleet

SMALL_TASK_CONF = {MAX_TASK_ROWS.key: 200, MAX_GROUP_ROWS.key: 200}


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Write history for 40 sensors with 100 readings each and one with 2,000, all with stuck runs, spikes and outages."""

    def make_reading(sensor: int, n: int) -> tuple:
        temperature = 50.0 if n % 50 == 25 else 10.0 + n // 10 % 2
        return (
            f"Sensor{sensor}",
            START + timedelta(minutes=30 * n, hours=n // 50 * 5),
            temperature,
        )

    rows = [
        make_reading(sensor, n)
        for sensor in range(41)
        for n in range(100 if sensor else 2000)
    ]
    return write_fleet(
        tmp_path_factory.mktemp("history"), temperature_humidity_history=rows
    )


@pytest.fixture
def tasks_by(capsys):
    """Return a function that finds a plan's largest partition count for a hash shuffle on exactly the given columns."""

    def get_max_partitions(df, *columns: str) -> int:
        df.explain()
        keys_pattern = "".join(rf"{name}#\d+L?, " for name in columns)
        return max(
            map(
                int,
                re.findall(
                    rf"hashpartitioning\({keys_pattern}(\d+)\)", capsys.readouterr().out
                ),
            )
        )

    return get_max_partitions


def test_skewed_key_is_sliced_when_it_would_fill_a_partition(spark, configure):
    configure({MAX_TASK_ROWS.key: 400, MAX_GROUP_ROWS.key: 100})
    df = spark.range(20_000).selectExpr(
        "if(id % 25 = 0, -1, id % 999) AS key", "timestamp_seconds(id) AS event_time"
    )
    skewed_df = Series(df, "key").in_order(
        lambda points, key, slicing: points.filter(F.lit(slicing is not None))
    )
    assert collect_rows(skewed_df.select("key").distinct()) == [(-1,)]


def test_recent_heat_partitions_scale_with_input_size(spark, configure, tasks_by):
    air_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS zone_code",
        "timestamp_seconds(9 * id) AS event_time",
        "id % 37 AS temperature",
    )
    dry_df = air_df.filter("temperature = 5").drop("temperature")
    expected = collect_rows(with_recent_heat(dry_df, air_df))
    configure(SMALL_TASK_CONF)
    heat_df = with_recent_heat(dry_df, air_df)
    assert (
        tasks_by(heat_df, "zone_code") >= 30
        and tasks_by(heat_df, "_slice", "zone_code") >= 10
    )
    assert_same_rows(heat_df, expected)


def test_spike_partitions_scale_with_input_size(spark, history, configure, tasks_by):
    configure(SMALL_TASK_CONF)
    spikes_df = health.temperature_spikes(spark, history)
    assert (
        tasks_by(spikes_df, "sensor_id") == 30
        and tasks_by(spikes_df, "_slice", "sensor_id") == 10
    )
    assert_matches_sql(spikes_df, health.temperature_spikes, history)


def test_skewed_sensor_timestamp_aggregation_scales_with_input_size(
    spark, history, configure, tasks_by
):
    configure(SMALL_TASK_CONF)
    assert (
        tasks_by(health.temperature_spikes(spark, history), "sensor_id", "event_time")
        == 10
    )


def test_duplicate_timestamps_are_aggregated_before_shuffle(spark, configure):
    configure(SMALL_TASK_CONF)
    df = spark.range(3000).selectExpr(
        "id div 3000 AS key", "timestamp_seconds(least(id div 2, 500)) AS event_time"
    )
    points_df = Series(df, "key", F.count("*").alias("readings")).transform(
        lambda points: points
    )
    shuffles = re.findall(
        r"hashpartitioning\(.*event_time#\d+, (\d+)\), (\w+)", get_query_plan(points_df)
    )
    assert sorted(shuffles) == [
        ("15", "REPARTITION_BY_NUM"),
        ("4", "ENSURE_REQUIREMENTS"),
    ]
    expected = [*((second, 2) for second in range(500)), (500, 2000)]
    assert_same_rows(
        points_df.select(F.unix_seconds("event_time"), "readings"), expected
    )


def test_stuck_run_partitions_scale_with_input_size(
    spark, history, configure, tasks_by
):
    configure(SMALL_TASK_CONF)
    runs_df = health.stuck_sensor_runs(spark, history)
    assert tasks_by(runs_df, "sensor_id") == 30
    assert (
        tasks_by(runs_df, "_slice", "sensor_id")
        == tasks_by(runs_df, "sensor_id", "_lane")
        == 10
    )
    assert_matches_sql(runs_df, health.stuck_sensor_runs, history)


def test_outage_partitions_scale_with_input_size(spark, history, configure, tasks_by):
    configure(SMALL_TASK_CONF)
    outages_df = health.sensor_outages(spark, history)
    assert tasks_by(outages_df, "sensor_id") == 30
    assert (
        tasks_by(outages_df, "_slice", "sensor_id")
        == tasks_by(outages_df, "sensor_id", "_lane")
        == 10
    )
    assert_matches_sql(outages_df, health.sensor_outages, history)
