"""Build one deduplicated time series per sensor or zone from readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.families import Measure
from furrow.functions.clock import HOUR, period_index
from furrow.operators import lookback, sequences
from furrow.operators.skew import (
    aggregate_with_hash_partitioning,
    estimate_skew,
    estimate_partition_count,
)
from furrow.operators.slicing import TimeSlicing, quantile_boundaries


class Series:
    """A time series with one point per ``key`` and ``event_time``; ``values`` aggregate the rows of each point.

    Regular keys are shuffled once and then processed with plain windows. The few hot keys
    are pre-aggregated and split into time slices, so that no task ever holds an entire hot
    key. The partition count scales with the row count, which bounds memory per task.
    Keys must not be null. The methods delegate to ``sequences`` and ``lookback``.
    """

    def __init__(self, rows: DataFrame, key: str, *values: Column):
        self.rows = rows
        self.key = key
        self.values = values

    @classmethod
    def of(cls, history: DataFrame, measure: Measure) -> "Series":
        """Build a per-sensor series of a measure's plausible values, keeping the maximum for duplicate timestamps."""
        return cls(
            history.filter(measure.is_plausible()),
            "sensor_id",
            F.max(measure.name).alias(measure.name),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``func`` to the points. It must process each key independently and handle hot keys."""
        return self.in_order(lambda points, key, slicing: func(points))

    def in_order(
        self, operator: Callable[..., DataFrame], *args, period: int = HOUR
    ) -> DataFrame:
        """Apply an operator, called as ``operator(points, key, *args, slicing=slicing)``."""

        def apply_operator(rows: DataFrame, slicing: TimeSlicing | None) -> DataFrame:
            points = aggregate_with_hash_partitioning(
                rows,
                slicing.tasks if slicing else None,
                [self.key, "event_time"],
                self._points,
            )
            return operator(points, self.key, *args, slicing=slicing)

        stats = estimate_skew(
            self.rows,
            self.key,
            lambda num_partitions: quantile_boundaries(period, num_partitions),
        )
        is_hot = F.col(self.key).isin(stats.busy)
        regular_rows = self.rows.filter(~is_hot)
        num_partitions = estimate_partition_count(self.rows, stats.rows)
        # Every later aggregation and window includes the key, so they all reuse this shuffle.
        regular_result = apply_operator(
            (
                regular_rows.repartition(num_partitions, self.key)
                if num_partitions
                else regular_rows.repartition(self.key)
            ),
            None,
        )
        if not stats.busy:
            return regular_result
        slicing = TimeSlicing(
            period,
            tuple(stats.figure),
            estimate_partition_count(self.rows, stats.busy_rows),
        )
        return regular_result.unionByName(
            apply_operator(self.rows.filter(is_hot), slicing)
        )

    def with_previous(self, *columns: str) -> DataFrame:
        return self.in_order(sequences.with_previous, *columns)

    def with_following(self, *columns: str) -> DataFrame:
        return self.in_order(sequences.with_following, *columns)

    def filled_forward(self, column: str) -> DataFrame:
        return self.in_order(sequences.filled_forward, column)

    def runs(
        self,
        label: Column,
        lowest_of: Column | None = None,
        max_pause: int | None = None,
    ) -> DataFrame:
        return self.in_order(sequences.runs, label, lowest_of, max_pause)

    def with_fading_mean(self, value: str, half_life: int) -> DataFrame:
        return self.in_order(
            sequences.with_fading_mean, value, half_life, period=min(half_life, HOUR)
        )

    def with_trailing(
        self, length: int, summary: lookback.MergeableAggregate, include_own: bool
    ) -> DataFrame:
        return self.in_order(
            lookback.with_trailing, length, summary, include_own, period=length
        )

    def _points(self, rows: DataFrame) -> DataFrame:
        dedup_keys = [self.key, "event_time"]
        return (
            rows.groupBy(dedup_keys).agg(*self.values)
            if self.values
            else rows.select(dedup_keys).distinct()
        )


def hourly_means(history: DataFrame, measure: Measure, *keys: str) -> DataFrame:
    """Compute the mean of plausible values per key and ``hour`` (hours since the epoch)."""
    hour = period_index("event_time", HOUR).alias("hour")
    return (
        history.filter(measure.is_plausible())
        .groupBy(*keys, hour)
        .agg(F.avg(measure.name).alias(measure.name))
    )
