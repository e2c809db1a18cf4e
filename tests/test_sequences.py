"""Time-sliced operators match a plain Python reference over each full series, regardless of slice boundaries."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from furrow.functions.clock import HOUR, MINUTE
from furrow.operators.lookback import moments, with_trailing
from furrow.operators.sequences import (
    filled_forward,
    runs,
    with_fading_mean,
    with_following,
    with_previous,
)
from furrow.operators.slicing import TimeSlicing
from tests.comparing import assert_same_rows

SLICINGS = {
    "whole": None,
    "hours": TimeSlicing(HOUR),
    "uneven": TimeSlicing(HOUR, (0, MINUTE, 7.5 * MINUTE, 30 * MINUTE)),
}

parametrize_slicing = pytest.mark.parametrize(
    "slicing", SLICINGS.values(), ids=SLICINGS
)


def generate_series(seed: int, num_points: int) -> list[tuple[int, float]]:
    """Generate (minute, value) pairs around the epoch, with bursts, long gaps and repeated values."""
    rng = random.Random(seed)
    minute = -3000
    series = []
    for _ in range(num_points):
        minute += rng.choice([1] * 20 + [2, 3, 10, 30, 60, 61, 40_000])
        series.append((minute, float(rng.choice([1, 1, 1, 2, 7]))))
    return series


SERIES = {
    "long": generate_series(1, 400),
    "short": generate_series(2, 30),
    "single": generate_series(3, 1),
}


def minute_to_timestamp(minute: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(minutes=minute)


def table(spark, series_by_key: dict):
    rows = [
        (key, minute, value)
        for key, points in series_by_key.items()
        for minute, value in points
    ]
    df = spark.createDataFrame(rows, "key string, minute bigint, value double")
    return df.selectExpr("key", "timestamp_seconds(minute * 60) AS event_time", "value")


@pytest.fixture(scope="module")
def points(spark):
    return table(spark, SERIES).checkpoint()


@parametrize_slicing
def test_lag_and_lead(points, slicing):
    result = with_previous(points, "key", "value", slicing=slicing)
    result = with_following(result, "key", slicing=slicing)
    expected = [
        (
            key,
            minute_to_timestamp(minute),
            previous and previous[1],
            following and minute_to_timestamp(following[0]),
        )
        for key, series in SERIES.items()
        for previous, (minute, _), following in zip(
            [None, *series], series, [*series[1:], None]
        )
    ]
    assert_same_rows(
        result.select("key", "event_time", "previous.value", "following.event_time"),
        expected,
    )


@parametrize_slicing
def test_runs_split_on_label_change_or_gap(points, slicing):
    expected = []
    for key, series in SERIES.items():
        expected_runs = []
        for previous, point in zip([None, *series], series):
            if (
                previous is None
                or (previous[1] == 1) != (point[1] == 1)
                or point[0] - previous[0] > 60
            ):
                expected_runs.append([])
            expected_runs[-1].append(point)
        for run, next_run in zip(expected_runs, [*expected_runs[1:], None]):
            span = (
                minute_to_timestamp(run[0][0]),
                minute_to_timestamp(run[-1][0]),
                len(run),
            )
            label = "high" if run[0][1] > 1 else None
            expected.append(
                (
                    key,
                    label,
                    *span,
                    min(value for _, value in run),
                    next_run and minute_to_timestamp(next_run[0][0]),
                )
            )
    result = runs(
        points,
        "key",
        F.when(F.col("value") > 1, "high"),
        F.col("value"),
        HOUR,
        slicing=slicing,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "slicing, half_life",
    [
        *((slicing, 60) for slicing in SLICINGS.values()),
        (None, 2),
        (TimeSlicing(2 * MINUTE), 2),
    ],
)
def test_exponential_moving_average(points, slicing, half_life):
    expected = []
    for key, series in SERIES.items():
        last_minute, smoothed = series[0]
        for minute, value in series:
            decay = 0.5 ** ((minute - last_minute) / half_life)
            last_minute = minute
            smoothed = decay * smoothed + (1 - decay) * value
            expected.append((key, minute_to_timestamp(minute), value, smoothed))
    assert_same_rows(
        with_fading_mean(points, "key", "value", half_life * MINUTE, slicing=slicing),
        expected,
    )


@parametrize_slicing
@pytest.mark.parametrize("include_own", [False, True])
def test_trailing_window_statistics(points, slicing, include_own):
    expected = []
    for key, series in SERIES.items():
        for minute, _ in series:
            window = [
                value
                for other_minute, value in series
                if minute - 60 <= other_minute < minute + include_own
            ]
            stats = [
                agg(window) if window else None
                for agg in (statistics.mean, statistics.pvariance, min, max)
            ]
            expected.append((key, minute_to_timestamp(minute), len(window), *stats))
    result = with_trailing(
        points, "key", HOUR, moments("value"), include_own, slicing=slicing
    )
    assert_same_rows(result.select("key", "event_time", "recent.*"), expected)


@parametrize_slicing
def test_forward_fill(points, slicing):
    expected = []
    for key, series in SERIES.items():
        for minute, value in series:
            peak_times = [
                minute_to_timestamp(t) for t, v in series if t <= minute and v == 7
            ]
            expected.append(
                (key, minute_to_timestamp(minute), value, max(peak_times, default=None))
            )
    with_peaks = points.withColumn(
        "peak_time", F.expr("if(value = 7, event_time, NULL)")
    )
    assert_same_rows(
        filled_forward(with_peaks, "key", "peak_time", slicing=slicing), expected
    )
