"""Tests that sketches and samples match exact results within their documented error bounds."""

import math

import pytest

from furrow.plans.curves import sample_readings_per_sensor
from furrow.plans.estimates import (
    approx_distinct_senders,
    approx_measure_quantiles,
    approx_resend_rate,
)
from furrow.streaming.senders import stream_heavy_senders
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows


def pair_with_exact_results(approx_df, data_dir: str, exact_sql: str):
    pairs = list(
        zip(
            sorted(collect_rows(approx_df)),
            sorted(fetch_sql_rows(data_dir, exact_sql)),
            strict=True,
        )
    )
    assert pairs
    return pairs


def test_distinct_senders(spark, any_data):
    exact_sql = """
        WITH sent AS (SELECT date_trunc('hour', record_time) AS hour, sent_id FROM all_messages)
        SELECT now, count(*) FILTER (hour = now), count(DISTINCT sent_id) FILTER (hour = now), count(DISTINCT sent_id)
        FROM (SELECT DISTINCT hour AS now FROM sent) JOIN sent ON hour BETWEEN now - INTERVAL 23 HOUR AND now
        GROUP BY ALL
    """
    for actual, expected in pair_with_exact_results(
        approx_distinct_senders(spark, any_data), any_data, exact_sql
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_resend_rate(spark, any_data):
    exact_sql = """
        SELECT topic, record_time::DATE, count(*), count(DISTINCT payload)
        FROM all_messages WHERE payload IS NOT NULL GROUP BY ALL
    """
    for actual, expected in pair_with_exact_results(
        approx_resend_rate(spark, any_data), any_data, exact_sql
    ):
        *_, message_count, distinct_count, rate = actual
        assert actual[:3] == expected[:3]
        assert distinct_count == pytest.approx(expected[3], rel=0.02, abs=2)
        assert (
            1 <= distinct_count <= message_count
            and rate == 1 - distinct_count / message_count
        )


def test_quantiles(spark, any_data):
    exact_sql = """
        WITH stored AS (FROM stored_air UNION ALL BY NAME FROM stored_co2 UNION ALL BY NAME FROM stored_soil)
        SELECT measure, event_time::DATE, list(value ORDER BY value)
        FROM stored UNPIVOT (value FOR measure IN (temperature, humidity, co2, soil_moisture))
        WHERE isfinite(value) GROUP BY ALL
    """
    for actual, (measure, date, values) in pair_with_exact_results(
        approx_measure_quantiles(spark, any_data), any_data, exact_sql
    ):
        n = len(values)
        assert (*actual[:4], actual[-1]) == (measure, date, n, values[0], values[-1])
        for q, estimate in zip((0.01, 0.5, 0.99), actual[4:7]):
            min_rank = max(1, math.floor((q - 0.002) * n))
            max_rank = min(n, math.ceil((q + 0.002) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_heavy_senders(spark, any_data):
    exact_sql = "SELECT sent_id, count(*) FROM all_messages WHERE topic = 'temperature_humidity' GROUP BY ALL"
    counts, known_sensors = dict(fetch_sql_rows(any_data, exact_sql)), dict(
        fetch_sql_rows(any_data, "FROM known_sensors")
    )
    total = sum(counts.values())
    heavy_hitters = collect_rows(stream_heavy_senders(spark, any_data))
    assert {sent_id for sent_id, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in heavy_hitters
    }
    for sent_id, estimate, is_known, total_messages in heavy_hitters:
        assert counts[sent_id] >= 0.0025 * total >= abs(estimate - counts[sent_id])
        assert (is_known, total_messages) == (sent_id in known_sensors, total)


def test_sample_is_stratified_by_sensor_and_uniform_over_time(spark, any_data):
    exact_sql = """
        SELECT sensor_id, event_time, temperature, count(*) OVER (PARTITION BY sensor_id),
               percent_rank() OVER (PARTITION BY sensor_id ORDER BY event_time) < 0.5
        FROM temperature_points
    """
    in_first_half = {row[:4]: row[4] for row in fetch_sql_rows(any_data, exact_sql)}
    sampled_rows = collect_rows(sample_readings_per_sensor(spark, any_data))
    assert len(set(sampled_rows)) == len(sampled_rows)
    for sensor_id, point_count in {(point[0], point[3]) for point in in_first_half}:
        sample_size = min(point_count, 20)
        assert [row[4] for row in sampled_rows if row[0] == sensor_id] == [
            point_count / sample_size
        ] * sample_size
    first_half_fraction = sum(in_first_half[row[:4]] for row in sampled_rows) / len(
        sampled_rows
    )
    assert first_half_fraction == pytest.approx(
        0.5, abs=0.01 + 2.5 / math.sqrt(len(sampled_rows))
    )


def test_sample_is_deterministic_for_same_seed_and_input(
    spark, spark_as_if_huge, awkward_data
):
    baseline_rows = collect_rows(
        sample_readings_per_sensor(spark, awkward_data, size=5, seed=1)
    )
    assert set(baseline_rows) != set(
        collect_rows(sample_readings_per_sensor(spark, awkward_data, size=5, seed=2))
    )
    assert_same_rows(
        sample_readings_per_sensor(spark_as_if_huge, awkward_data, size=5, seed=1),
        baseline_rows,
    )
