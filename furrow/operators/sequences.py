"""Order-dependent time series operations: lag/lead, run detection, forward fill and moving averages.

One sensor or zone may hold a third of all rows, which rules out a window partitioned by
the key alone. Such a series is split by a ``TimeSlicing``. Each slice is processed with an
ordinary window, and only one or two rows per slice take part in the cross-slice merge.
Keys that are known to be small need no slicing and skip that second pass.

Inputs must have a key column and an ``event_time`` that is unique within the key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.functions.clock import micros_between, period_index, period_start
from furrow.operators.slicing import TimeSlicing

# Half-lives per block of an exponentially decayed sum: 2**512 fits in a double, and 2**-512 is far below its precision.
_BLOCK_HALF_LIVES = 512


def with_previous(
    points: DataFrame, key: str, *columns: str, slicing: TimeSlicing | None
) -> DataFrame:
    """Add ``previous``, a struct of ``event_time`` and ``columns`` from the key's preceding point, or null."""
    return _with_adjacent_row(points, key, columns, "previous", F.lag, slicing)


def with_following(
    points: DataFrame, key: str, *columns: str, slicing: TimeSlicing | None
) -> DataFrame:
    """Add ``following``, a struct of ``event_time`` and ``columns`` from the key's next point, or null."""
    return _with_adjacent_row(points, key, columns, "following", F.lead, slicing)


def _with_adjacent_row(
    points: DataFrame,
    key: str,
    columns: tuple[str, ...],
    output_col: str,
    offset_fn: Callable,
    slicing: TimeSlicing | None,
) -> DataFrame:
    adjacent_row = offset_fn(F.struct("event_time", *columns))
    if slicing is None:
        return points.withColumn(output_col, adjacent_row.over(_event_time_window(key)))
    return (
        slicing.apply(points)
        .transform(slicing.deal, "_slice", key)
        .withColumns(
            {
                output_col: adjacent_row.over(_event_time_window("_slice", key)),
                "_lane": _lane(key),
            }
        )
        .transform(slicing.deal, key, "_lane")
        .withColumn(
            output_col,
            F.coalesce(output_col, adjacent_row.over(_event_time_window(key, "_lane"))),
        )
        .drop("_slice", "_lane")
    )


def filled_forward(
    points: DataFrame, key: str, column: str, *, slicing: TimeSlicing | None
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the key's last non-null value, if there is one."""

    def last_non_null(*partition_cols: str) -> Column:
        return F.last(column, ignorenulls=True).over(
            _cumulative_window(_event_time_window(*partition_cols))
        )

    if slicing is None:
        return points.withColumn(column, last_non_null(key))
    return (
        slicing.apply(points)
        .transform(slicing.deal, "_slice", key)
        .withColumns({column: last_non_null("_slice", key), "_lane": _lane(key)})
        .transform(slicing.deal, key, "_lane")
        .withColumn(column, last_non_null(key, "_lane"))
        .transform(slicing.deal, "_slice", key)
        .withColumn(column, last_non_null("_slice", key))
        .drop("_slice", "_lane")
    )


def runs(
    points: DataFrame,
    key: str,
    label: Column,
    lowest_of: Column | None = None,
    max_pause: int | None = None,
    *,
    slicing: TimeSlicing | None,
) -> DataFrame:
    """Find maximal runs of consecutive points with the same ``label`` (gaps and islands).

    Labels are compared with null-safe equality. A gap longer than ``max_pause`` microseconds
    also ends a run. Returns the key, ``label``, ``run_start``, ``run_end``, ``points``,
    ``lowest`` (the minimum of ``lowest_of``) and ``next_start`` (the start of the key's next run).
    """

    def merge_segments(
        segments: DataFrame, partition_cols: list[str], can_merge: Column
    ) -> DataFrame:
        """Merge consecutive segments that belong to the same run within each window partition."""
        window = _event_time_window(*partition_cols)
        previous_end = F.lag("run_end").over(window)
        continues_run = (
            can_merge
            & previous_end.isNotNull()
            & F.lag("label").over(window).eqNullSafe(F.col("label"))
        )
        if max_pause is not None:
            continues_run &= micros_between(previous_end, "event_time") <= max_pause
        numbered = segments.withColumns(
            {
                "run_no": F.count_if(~continues_run).over(_cumulative_window(window)),
                "next_start": F.coalesce(
                    "next_start", F.lead("event_time").over(window)
                ),
            }
        )
        return numbered.groupBy(*partition_cols, "run_no", "label").agg(
            F.min("event_time").alias("event_time"),
            F.max("run_end").alias("run_end"),
            F.sum("points").alias("points"),
            F.min("lowest").alias("lowest"),
            F.max_by("next_start", "event_time").alias("next_start"),
        )

    point_segments = points.select(
        key,
        "event_time",
        label.alias("label"),
        F.lit(lowest_of).cast("double").alias("lowest"),
    )
    point_segments = point_segments.selectExpr(
        "*", "event_time AS run_end", "1L AS points", "timestamp(NULL) AS next_start"
    )
    if slicing is None:
        merged_runs = merge_segments(point_segments, [key], F.lit(True))
    else:
        slice_segments = merge_segments(
            slicing.deal(slicing.apply(point_segments), "_slice", key),
            ["_slice", key],
            F.lit(True),
        )
        # Only a slice's first and last segments can be part of a longer run.
        interior_slice = F.expr(
            "if(run_no > 1 AND next_start IS NOT NULL, _slice, NULL)"
        )
        repartitioned = slicing.deal(
            slice_segments.withColumn("_lane", interior_slice), key, "_lane"
        )
        merged_runs = merge_segments(
            repartitioned, [key, "_lane"], F.expr("run_no = 1")
        )
    return merged_runs.selectExpr(
        key,
        "label",
        "event_time AS run_start",
        "run_end",
        "points",
        "lowest",
        "next_start",
    )


def with_fading_mean(
    points: DataFrame,
    key: str,
    value: str,
    half_life: int,
    *,
    slicing: TimeSlicing | None,
) -> DataFrame:
    """Add ``smoothed``, an exponentially weighted moving average (EWMA) with the given ``half_life``.

    The recurrence ``s = w * s_prev + (1 - w) * x`` unrolls into a sum in which each
    point contributes ``(1 - w) * x`` once, and that term then decays with elapsed time alone.
    Scaled to a common origin, the contributions form a cumulative sum, which splits into
    the value at a slice's first point and the contributions of its later points.
    """

    def decay_since(start_time: Column) -> Column:
        return F.pow(0.5, micros_between(start_time, "event_time") / half_life)

    def contribution(*partition_cols: str) -> Column:
        return (
            1
            - decay_since(F.lag("event_time").over(_event_time_window(*partition_cols)))
        ) * F.col(value)

    def with_decayed_sum(
        df: DataFrame, output_col: str, contributions: Column, *partition_cols: str
    ) -> DataFrame:
        block_length = _BLOCK_HALF_LIVES * half_life
        block_decay = decay_since(period_start("event_time", block_length))
        current_block_sum = F.sum("_scaled").over(
            _cumulative_window(_event_time_window(*partition_cols, "_block"))
        )
        previous_block_sum = F.sum("_scaled").over(
            Window.partitionBy(*partition_cols).orderBy("_block").rangeBetween(-1, -1)
        )
        running_sum = (
            current_block_sum
            + F.coalesce(previous_block_sum, F.lit(0.0)) * 0.5**_BLOCK_HALF_LIVES
        )
        scaled = df.withColumns(
            {
                "_block": period_index("event_time", block_length),
                "_scaled": contributions / block_decay,
            }
        )
        return scaled.withColumn(output_col, running_sum * block_decay).drop(
            "_block", "_scaled"
        )

    if slicing is None:
        return with_decayed_sum(
            points, "smoothed", F.coalesce(contribution(key), value), key
        )
    if slicing.period > half_life:
        raise ValueError("a slice must not be longer than the half-life")

    slice_window = _cumulative_window(_event_time_window("_slice", key))
    period_decay = decay_since(period_start("event_time", slicing.period))
    local_sums = slicing.deal(slicing.apply(points), "_slice", key).withColumns(
        {
            "_added": F.sum(contribution("_slice", key) / period_decay).over(
                slice_window
            )
            * period_decay,
            "_lane": _lane(key),
        }
    )
    local_sums = slicing.deal(local_sums, key, "_lane")
    # A slice's first point has a null ``_added`` and contributes its own term; its last contributes the sum of the rest.
    with_carry = with_decayed_sum(
        local_sums,
        "_carried",
        F.coalesce("_added", contribution(key, "_lane"), value),
        key,
        "_lane",
    )
    smoothed = F.first(F.col("_carried") / period_decay).over(
        slice_window
    ) * period_decay + F.coalesce("_added", F.lit(0.0))
    return slicing.deal(with_carry, "_slice", key).select(
        *points.columns, smoothed.alias("smoothed")
    )


def _lane(key: str) -> Column:
    """Return the slice ID for interior rows, and null for each slice's first and last rows so they share a partition."""
    slice_window = _event_time_window("_slice", key)
    is_interior = (
        F.lag("event_time").over(slice_window).isNotNull()
        & F.lead("event_time").over(slice_window).isNotNull()
    )
    return F.when(is_interior, F.col("_slice"))


def _event_time_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("event_time")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
