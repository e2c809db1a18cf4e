"""Per-group order statistics that stay parallel under heavy data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.limits import MAX_GROUP_ROWS
from furrow.operators.joins import Lookup
from furrow.operators.skew import (
    repartition_by_keys,
    repartition_by_range,
    find_large_groups,
    materialize_with_bounded_splits,
    estimate_partition_count,
)
from furrow.sources.files import checkpoint_reliably

_SKETCH_ACCURACY = 10_000


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Each input partition is reduced to ``n`` rows per group before the final shuffle.
    Spark does this automatically for a small rank limit; a larger limit needs an
    explicit first pass.
    """

    def take_top_n(candidates: DataFrame, partition_cols: list[str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(f"position <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_task", F.spark_partition_id()), [*keys, "_task"]
        ).drop("_task")
    return take_top_n(df, keys)


def first_row_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def exact_median(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Compute each group's ``size``, exact ``lower_median`` and ``upper_median``, ``least`` and ``greatest``.

    Small groups are sorted directly. In a large group, values outside the estimated median
    bounds are only counted. This preserves the median and collapses all but a thousandth
    of the group into two rows before sorting. Keys and values must not be null, and ``df``
    should be cheap to scan several times.
    """
    histogram = df.selectExpr(
        *keys,
        f"{value_col} AS value",
        "1L AS weight",
        f"{value_col} AS least",
        f"{value_col} AS greatest",
    )
    large_groups = checkpoint_reliably(find_large_groups(df, keys))
    if not large_groups.isEmpty():
        large_group_rows = Lookup(large_groups, *keys).attach(histogram, "inner")
        with_bounds = Lookup(
            checkpoint_reliably(_estimate_median_bounds(large_group_rows, keys)), *keys
        ).attach(histogram)
        collapsed = (
            with_bounds.filter("edges IS NOT NULL")
            .withColumn(
                "side",
                F.expr("int(double(value) > edges[1]) - int(double(value) < edges[0])"),
            )
            .groupBy(*keys, "side", F.expr("if(side = 0, value, NULL) AS inside"))
            .agg(
                F.min("value").alias("value"),
                F.sum("weight").alias("weight"),
                *_min_max_aggregates(),
            )
            .drop("side", "inside")
        )
        histogram = (
            with_bounds.filter("edges IS NULL").drop("edges").unionByName(collapsed)
        )
    return median_of_histogram(histogram, keys, *_min_max_aggregates())


def _estimate_median_bounds(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return lower and upper median bounds, as ``edges``, for each group larger than ``MAX_GROUP_ROWS``.

    The sketch's rank error guarantee applies to the values as doubles, so only compare doubles with the bounds.
    """
    size_threshold = MAX_GROUP_ROWS.of(df.sparkSession)
    margin = min(0.5, 3 / _SKETCH_ACCURACY + 1 / size_threshold)
    bounds = F.percentile_approx(
        F.col("value").cast("double"), [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    group_stats = df.groupBy(keys).agg(
        F.count("*").alias("size"), bounds.alias("edges")
    )
    return group_stats.filter(F.col("size") > size_threshold).drop("size")


def _min_max_aggregates() -> list[Column]:
    return [F.min("least").alias("least"), F.max("greatest").alias("greatest")]


def median_of_histogram(
    histogram: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``size``, ``lower_median`` and ``upper_median`` from rows of ``value`` and ``weight``.

    A group's distinct values are sorted in one task, so the caller must bound their cardinality.
    ``extra_aggs`` are additional aggregates over the histogram's rows.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "size": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.expr("max(size) AS size"),
        F.expr("min(value) FILTER (WHERE 2 * reached >= size) AS lower_median"),
        F.expr("min(value) FILTER (WHERE 2 * reached > size) AS upper_median"),
        *extra_aggs,
    )


def with_running_sums(
    df: DataFrame,
    keys: list[str],
    order_by: Column,
    *sum_cols: str,
    already_in_ranges: bool = False,
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<name>`` and a group total ``total_<name>`` for each of ``sum_cols``.

    Rows are split into range partitions of bounded size, so a huge group, or the whole table
    if ``keys`` is empty, spans many tasks. Offsets between partitions are computed from just one
    row per group and partition. ``order_by`` must be unique within a group, and keys must not be null.

    Set ``already_in_ranges`` to skip a shuffle if ``df`` is already range-partitioned by
    ``keys`` and ``order_by``, as returned by ``aggregate_with_range_partitioning``.
    """
    if not already_in_ranges:
        df = materialize_with_bounded_splits(df)
        df = repartition_by_range(
            df, estimate_partition_count(df, df.count()), *keys, order_by
        )
    partitioned = materialize_with_bounded_splits(
        df.withColumn("_range", F.spark_partition_id())
    )
    num_partitions = estimate_partition_count(partitioned, partitioned.count())
    range_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_frame, full_frame = (
        range_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    running_frame = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals = partitioned.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = subtotals.select(
        *keys,
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_frame)).alias(f"running_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_frame).alias(f"total_{name}") for name in sum_cols),
    )
    # Apply the window first: the join reuses its sort, so a task buffers its rows only once.
    local_sums = {
        f"_within_{name}": F.sum(name).over(running_frame) for name in sum_cols
    }
    with_offsets = (
        repartition_by_keys(partitioned, num_partitions, *keys, "_range")
        .withColumns(local_sums)
        .join(offsets, [*keys, "_range"])
    )
    running_sums = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"_within_{name}")
        for name in sum_cols
    }
    return with_offsets.withColumns(running_sums).drop("_range", *local_sums)
