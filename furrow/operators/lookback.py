"""Trailing time window aggregates, computed without a self-join.

A time range join emits every matching pair, and a sliding window frame visits every
pair, so both are quadratic for a hot key. This implementation is linear, and no task
holds more than one time slice of one key.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.functions.numeric import evaluate_once
from furrow.operators.slicing import TimeSlicing


@dataclass(frozen=True)
class MergeableAggregate:
    """A struct of aggregates and a function that merges two partial results.

    ``aggregates`` maps each field name to an aggregate function and its input column.
    ``merge`` must also accept the aggregate of an empty input, or null in its place.
    """

    aggregates: Mapping[str, tuple[Callable[[Column], Column], str]]
    merge: Callable[[Column, Column], Column]

    def of_group(self) -> Column:
        return F.struct(
            *(
                agg_fn(F.col(column)).alias(name)
                for name, (agg_fn, column) in self.aggregates.items()
            )
        )

    def of_frame(self, frame: WindowSpec, condition: Column) -> Column:
        specs = self.aggregates.items()
        return F.struct(
            *(
                agg_fn(F.when(condition, F.col(column))).over(frame).alias(name)
                for name, (agg_fn, column) in specs
            )
        )


def moments(value_col: str) -> MergeableAggregate:
    """Build an aggregate of a column's ``n``, ``mean``, population ``variance``, ``low`` and ``high``.

    Variances are merged directly (Chan, Golub and LeVeque, 1979), because sums of squares
    are numerically unstable for a nearly constant series.
    """

    def merge(a: Column, b: Column) -> Column:
        (n_a, mean_a, variance_a), (n_b, mean_b, variance_b) = (
            [F.coalesce(partial[name], F.lit(0)) for name in ("n", "mean", "variance")]
            for partial in (a, b)
        )
        weight_b = F.try_divide(n_b, n_a + n_b)
        delta = mean_b - mean_a
        return F.struct(
            (n_a + n_b).alias("n"),
            (mean_a + weight_b * delta).alias("mean"),
            (
                (1 - weight_b) * (variance_a + weight_b * delta * delta)
                + weight_b * variance_b
            ).alias("variance"),
            F.least(a["low"], b["low"]).alias("low"),
            F.greatest(a["high"], b["high"]).alias("high"),
        )

    agg_fns = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    return MergeableAggregate(
        {name: (agg_fn, value_col) for name, agg_fn in agg_fns.items()}, merge
    )


def with_trailing(
    points: DataFrame,
    key: str,
    length: int,
    summary: MergeableAggregate,
    include_own: bool,
    *,
    slicing: TimeSlicing | None,
) -> DataFrame:
    """Add ``recent``, the ``summary`` aggregate of the key's points in the last ``length`` microseconds.

    ``points`` must have one row per key and ``event_time``. The lower bound is inclusive,
    and the current row is included only if ``include_own`` is set. ``slicing.period``
    must equal ``length``; if ``slicing`` is None, each period is a single slice.

    Each window then consists of a suffix of one slice, some full slices and a prefix of
    another. Prefixes and suffixes are running aggregates. A copy of each point, shifted
    one period later (``is_echo``), colocates the suffix with the rows that need it.
    """
    slicing = slicing or TimeSlicing(length)
    if slicing.period != length:
        raise ValueError("the slicing must repeat with the length of the span")

    is_shifted = F.col("is_echo")
    slice_window = Window.partitionBy("_slice", key)
    prefix_frame = slice_window.orderBy("at", "is_echo").rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    suffix_frame = slice_window.orderBy(F.desc("at"), F.desc("is_echo")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sliced = slicing.apply(points)
    aggregated = (
        sliced.withColumn("is_echo", F.expr("explode(array(false, true))"))
        .withColumn("at", F.expr(f"unix_micros(event_time) + if(is_echo, {length}, 0)"))
        .withColumn("_slice", F.expr(f"_slice + if(is_echo, {slicing.per_period}, 0)"))
        .transform(slicing.deal, "_slice", key)
        .withColumn("recent", summary.of_frame(suffix_frame, is_shifted))
        .filter(~is_shifted)
        .withColumn("head", summary.of_frame(prefix_frame, ~is_shifted))
        .withColumn(
            "recent", evaluate_once(summary.merge(F.col("recent"), F.col("head")))
        )
    )
    if slicing.cuts:
        middle_frame = (
            Window.partitionBy(key)
            .orderBy("_slice")
            .rangeBetween(1 - slicing.per_period, -1)
        )
        slice_aggs = sliced.groupBy("_slice", key).agg(
            summary.of_group().alias("whole")
        )
        null_agg = F.lit(None).cast(slice_aggs.schema["whole"].dataType.simpleString())
        middle_aggs = slice_aggs.withColumn(
            "between", F.collect_list("whole").over(middle_frame)
        ).select(
            "_slice",
            key,
            F.aggregate("between", null_agg, summary.merge).alias("middle"),
        )
        aggregated = aggregated.join(middle_aggs, ["_slice", key])
        aggregated = aggregated.withColumn(
            "recent", evaluate_once(summary.merge(F.col("recent"), F.col("middle")))
        )
    return aggregated.select(*points.columns, "recent")
