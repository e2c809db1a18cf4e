"""Operators return exact results and distribute work across partitions when one hot key holds a third of the rows."""

import statistics
from bisect import bisect
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.functions.clock import HOUR
from furrow.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from furrow.operators.joins import SALT_BUCKETS, Lookup, join_aggregates, salted_join
from furrow.operators.ranking import exact_median, top_n_per_group, with_running_sums
from furrow.operators.regression import fit_least_squares
from furrow.operators.series import Series
from furrow.operators.skew import (
    find_hot_keys,
    find_hot_keys_with_aggregate,
    get_shuffle_partitions,
)
from furrow.operators.slicing import TimeSlicing, quantile_boundaries
from tests.comparing import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def readings(spark):
    return spark.range(0, 30_000, 1, 40).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 100)) AS sensor_id",
        "timestamp_seconds(id) AS event_time",
        "pmod(xxhash64(id), 5000) AS value",
    )


@pytest.fixture(scope="module")
def values(readings) -> dict[str, list[int]]:
    return {
        key: sorted(group)
        for key, group in collect_rows(
            readings.groupBy("sensor_id").agg(F.collect_list("value"))
        )
    }


@pytest.fixture
def many_tasks(configure):
    settings = {
        "shuffle.partitions": 40,
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})


def count_hot_key_partitions(df) -> int:
    return len(
        {
            partition
            for key, partition in collect_rows(
                df.select("sensor_id", F.spark_partition_id())
            )
            if key == "busy"
        }
    )


def test_key_is_hot_only_above_max_group_rows(readings, configure):
    assert find_hot_keys(readings, "sensor_id") == []
    configure({MAX_GROUP_ROWS.key: 100})
    assert find_hot_keys(readings, "sensor_id") == ["busy"]


def test_hot_key_detection_bounds_sample_size_on_large_clusters(spark, configure):
    configure({MAX_GROUP_ROWS.key: 500, "spark.sql.shuffle.partitions": 300})
    df = spark.range(4_000_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS sensor_id")
    hot_keys, sample_size = find_hot_keys_with_aggregate(df, "sensor_id", F.count("*"))
    assert hot_keys == [-1] and sample_size == pytest.approx(1_200_000, rel=0.01)


def test_time_slices_are_fine_grained_and_balanced_on_large_clusters(
    readings, configure
):
    configure({MAX_GROUP_ROWS.key: 500, "spark.sql.shuffle.partitions": 10_000})
    hot_keys, boundaries = find_hot_keys_with_aggregate(
        readings,
        "sensor_id",
        quantile_boundaries(HOUR, get_shuffle_partitions(readings)),
    )
    sliced = TimeSlicing(HOUR, tuple(boundaries)).apply(readings)
    slice_sizes = Counter(collect_rows(sliced.select("_slice")))
    assert (hot_keys, len(boundaries)) == (["busy"], 399)
    assert max(slice_sizes.values()) <= 1.5 * statistics.mean(slice_sizes.values())


@pytest.mark.parametrize(
    "micros_apart", [1, 1_000_000], ids=["in one burst", "over hours"]
)
def test_hot_key_series_is_distributed_across_partitions(
    readings, configure, many_tasks, micros_apart
):
    configure({MAX_GROUP_ROWS.key: 100})
    rescaled = readings.withColumn(
        "event_time", F.timestamp_micros(F.unix_seconds("event_time") * micros_apart)
    )
    assert (
        count_hot_key_partitions(
            Series(rescaled, "sensor_id").with_previous().filter("previous IS NOT NULL")
        )
        > 15
    )


def test_lookup_is_broadcast_only_within_size_limit(
    spark, readings, configure, many_tasks
):
    lookup = Lookup(
        spark.sql("VALUES ('busy', 1), ('7', 2), ('7', 3), (NULL, 4)").toDF(
            "sensor_id", "n"
        ),
        "sensor_id",
    )
    configure({MAX_BROADCAST_BYTES.key: lookup.size_bytes})
    broadcast = lookup.attach(readings)
    configure({MAX_BROADCAST_BYTES.key: lookup.size_bytes - 1})
    salted = lookup.attach(readings)
    hot_key_salted = lookup.spreading(["busy"]).attach(readings)

    assert "BroadcastHashJoin" in get_query_plan(broadcast)
    assert "Broadcast" not in get_query_plan(salted)
    assert_same_rows(salted, broadcast)
    assert_same_rows(hot_key_salted, broadcast)
    assert (
        SALT_BUCKETS / 2
        < count_hot_key_partitions(salted)
        <= SALT_BUCKETS
        < count_hot_key_partitions(hot_key_salted)
    )


def test_lookup_with_history_replicates_only_hot_keys(
    spark, readings, configure, many_tasks
):
    configure({MAX_BROADCAST_BYTES.key: -1, MAX_GROUP_ROWS.key: 1000})
    lookup = Lookup(readings.select("sensor_id").distinct(), "sensor_id")
    assert lookup.expecting(lambda: readings.limit(0), "sensor_id") is lookup
    joined = lookup.expecting(lambda: readings, "sensor_id").attach(readings)
    partition_counts = Counter(
        key
        for key, _ in set(
            collect_rows(joined.select("sensor_id", F.spark_partition_id()))
        )
    )
    assert partition_counts.pop("busy") > SALT_BUCKETS and set(
        partition_counts.values()
    ) == {1}


def test_running_sums_carry_across_hot_key_range_partitions(
    readings, values, many_tasks
):
    sums = with_running_sums(
        readings.groupBy("sensor_id", "value").count(),
        ["sensor_id"],
        F.col("value"),
        "count",
    )
    expected = {
        (key, value, bisect(group, value), len(group))
        for key, group in values.items()
        for value in group
    }
    assert_same_rows(sums.drop("count"), expected)
    assert count_hot_key_partitions(sums) > 3


def test_join_aggregates_enables_aqe_skew_join_unlike_plain_join(readings, configure):
    aqe_conf = {
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    settings = {"shuffle.partitions": 40, "autoBroadcastJoinThreshold": -1, **aqe_conf}
    configure({f"spark.sql.{name}": value for name, value in settings.items()})
    counts = readings.groupBy("sensor_id").count()
    plain_join = readings.join(counts, "sensor_id")
    skew_join = join_aggregates(readings, counts, ["sensor_id"])
    assert sorted(skew_join.collect()) == sorted(plain_join.collect())
    assert "skew=true" in get_query_plan(
        skew_join
    ) and "skew=true" not in get_query_plan(plain_join)


def test_salted_join_is_correct_after_shuffle_output_loss(spark, readings, many_tasks):
    joined = salted_join(readings, readings.groupBy("sensor_id").count(), ["sensor_id"])
    rows = joined.toLocalIterator()
    first_half = list(islice(rows, 15_000))
    # Simulate node loss by unregistering the host's shuffle output, as Spark does on a real failure.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    assert sorted([*first_half, *rows]) == sorted(joined.collect())


@pytest.mark.parametrize("group_rows", [100, 100_000])
def test_medians_are_exact(readings, values, configure, group_rows):
    configure({MAX_GROUP_ROWS.key: group_rows})
    expected = [
        (
            key,
            len(group),
            statistics.median_low(group),
            statistics.median_high(group),
            group[0],
            group[-1],
        )
        for key, group in values.items()
    ]
    assert_same_rows(exact_median(readings, ["sensor_id"], "value"), expected)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(readings, values, count):
    expected = [
        (key, value, n)
        for key, group in values.items()
        for n, value in enumerate(group[:count], 1)
    ]
    assert_same_rows(
        top_n_per_group(readings.drop("event_time"), ["sensor_id"], ["value"], count),
        expected,
    )


def test_least_squares_matches_numpy_and_returns_null_for_collinear_predictors(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 50))
    y = 3 + 2 * a - b + noise
    groups = {
        "free": (a, b),
        "constant": (np.full(50, 0.1), b),
        "collinear": (a, 2 * a + 1),
    }
    rows = [
        (key, *map(float, row))
        for key, predictors in groups.items()
        for row in zip(*predictors, y)
    ]
    coefficients, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(50), a, b]), y)
    assert_same_rows(
        fit_least_squares(
            spark.createDataFrame(rows, ["key", "a", "b", "y"]), "key", ["a", "b"], "y"
        ),
        [
            ("free", 50, *coefficients, (rss / 50) ** 0.5),
            *((key, 50, *[None] * 4) for key in list(groups)[1:]),
        ],
    )
