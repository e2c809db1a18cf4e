"""Tests that distribution shift is computed with bounded partition sizes. All values are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from furrow.limits import MAX_GROUP_ROWS, MAX_TASK_ROWS
from furrow.models.baselines import measure_distribution_shift
from furrow.operators.ranking import with_running_sums
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from tests.fleets import NAN, at, known_sensors, write_fleet


def test_running_sums_scale_partition_count_with_input_size(spark, configure):
    configure({MAX_TASK_ROWS.key: 300, "spark.sql.autoBroadcastJoinThreshold": -1})
    counts_df = spark.range(6000).selectExpr(
        "id div 20 AS key", "id % 20 AS value", "1L AS n"
    )
    sums_df = with_running_sums(counts_df, ["key"], F.col("value"), "n")
    rows = collect_rows(
        sums_df.select(
            F.spark_partition_id(), F.expr("running_n = value + 1 AND total_n = 20")
        )
    )
    assert [is_correct for _, is_correct in rows] == [True] * 6000
    assert max(Counter(rows).values()) <= 600


def test_distribution_shift_matches_reference_sql_with_small_partitions(
    spark, awkward_data, configure
):
    configure({MAX_TASK_ROWS.key: 500})
    assert_matches_sql(
        measure_distribution_shift(spark, awkward_data),
        measure_distribution_shift,
        awkward_data,
    )


def test_values_are_shuffled_twice_with_bounded_input_partitions(
    spark, awkward_data, configure, monkeypatch
):
    configure({MAX_TASK_ROWS.key: 500})
    dataframe_cls = type(spark.range(0))
    max_partition_sizes = []

    def track_partition_sizes(repartition_fn):
        def wrapper(df, *args):
            max_partition_sizes.append(
                max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())
            )
            return repartition_fn(df, *args)

        return wrapper

    for name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(
            dataframe_cls, name, track_partition_sizes(getattr(dataframe_cls, name))
        )
    assert measure_distribution_shift(spark, awkward_data).sparkSession is spark
    # Each reading has up to two values, so the bound is twice MAX_TASK_ROWS.
    assert max(max_partition_sizes) <= 1000 and len(max_partition_sizes) == 2


def test_running_sums_sort_input_once(spark, configure):
    configure({MAX_TASK_ROWS.key: 300, "spark.sql.autoBroadcastJoinThreshold": -1})
    counts_df = spark.range(900).selectExpr(
        "id div 20 AS key", "id % 20 AS value", "1L AS n"
    )
    plan = get_query_plan(with_running_sums(counts_df, ["key"], F.col("value"), "n"))
    assert len(re.findall(r"^\(\d+\) Sort\nInput .*value#", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "settings",
    [{}, {MAX_TASK_ROWS.key: 2, MAX_GROUP_ROWS.key: 1}],
    ids=["one task", "many tasks"],
)
def test_counts_duplicates_and_ignores_missing_values(
    spark, tmp_path, configure, settings
):
    configure(settings)
    history = [
        ("Sensor1", value) for value in (-0.0, 0.0, 10.0, 10.0, None, NAN, -1.0)
    ] + [(None, 5.0), ("", 5.0)]
    live_payloads = [
        f"sensor{n},{value},{at('10:00')}"
        for n, value in [(1, 10), (1, 20), (2, 7), (2, 7)]
    ] + [None, ""]
    data_dir = write_fleet(
        tmp_path,
        known_sensors=known_sensors(2),
        co2_history=[(sensor, at("10:00", -1), value) for sensor, value in history],
        co2_messages=[
            (offset, 0, None, payload, at("10:00"), 0)
            for offset, payload in enumerate(live_payloads)
        ],
    )
    unmatched_rows = [
        ("co2", "", 1, 0, None, None, None),
        ("co2", "Sensor2", 0, 2, None, None, None),
    ]
    expected = [("co2", "Sensor1", 4, 2, 0.5, 10.0, 10.0), *unmatched_rows]
    assert_same_rows(measure_distribution_shift(spark, data_dir), expected)
