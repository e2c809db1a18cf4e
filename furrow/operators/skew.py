"""Detect and mitigate data skew, so that only hot keys incur the cost of being split.

Skew statistics are estimated from a sample. They determine partitioning and never affect results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.limits import MAX_GROUP_ROWS, MAX_TASK_ROWS
from furrow.session import clone_session
from furrow.sources.files import materialize

MAX_HOT_KEYS = 10_000

# Expected sample size for a group at the size limit, which estimates its row count to about 3%.
_SAMPLES_PER_GROUP = 1_000

# The sketch overestimates a count by at most 3.5 * row count / number of counters.
_COUNTERS_PER_KEY = 16

# A single task merges the partial sketches, so cap their number on large clusters.
_MAX_SKETCHES = 256


@dataclass(frozen=True)
class SkewStats:
    """Estimated row counts per hot key and in total, plus an extra aggregate of the sample in ``figure``."""

    rows_by_busy_key: dict
    rows: float
    figure: object

    @property
    def busy(self) -> list:
        return list(self.rows_by_busy_key)

    @property
    def busy_rows(self) -> float:
        return sum(self.rows_by_busy_key.values())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, row_count: float) -> int | None:
    """Return the partition count for ``row_count`` rows, or None to let Spark choose if they fit in one task.

    Adaptive query execution never adds partitions for a window or an aggregation, and it
    coalesces them by compressed size, which is a fortieth of the in-memory size of sorted readings.
    """
    min_partitions = math.ceil(row_count / MAX_TASK_ROWS.of(df.sparkSession))
    return (
        max(min_partitions, get_shuffle_partitions(df)) if min_partitions > 1 else None
    )


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``. If ``num_partitions`` is None, leave the shuffle to the next operation."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def materialize_with_bounded_splits(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and read it back in splits of at most ``MAX_TASK_ROWS`` rows.

    Spark sizes splits by bytes, and narrow rows take a twentieth as much space in Parquet as in
    memory. A task that writes to many shuffle partitions buffers all its rows, or spills them.
    """
    spark = df.sparkSession
    file_per_task_conf = {
        "spark.sql.files.maxRecordsPerFile": MAX_TASK_ROWS.of(spark),
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }
    return _bind_to_session(
        materialize(_bind_to_session(df, clone_session(spark, file_per_task_conf))),
        spark,
    )


def _bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark``. File splits still follow the settings of the session that opened the files."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` whose groups exceed ``MAX_GROUP_ROWS`` and would fill over a quarter of a partition.

    Uses a frequent-items sketch, which shuffles a fixed amount of data. Returns at
    most ``MAX_HOT_KEYS`` values, regardless of table size.
    """
    return find_hot_keys_with_aggregate(df, key, F.lit(None))[0]


def find_hot_keys_with_aggregate(
    df: DataFrame, key: str, extra_agg: Column
) -> tuple[list, object]:
    """Like ``find_hot_keys``, but also evaluate ``extra_agg`` over the sample in the same pass."""
    stats = _sketch_skew_stats(df, key, extra_agg, get_shuffle_partitions(df))
    return stats.busy, stats.figure


def estimate_skew(
    df: DataFrame,
    key: str,
    build_agg: Callable[[int], Column] = lambda num_partitions: F.lit(None),
) -> SkewStats:
    """Estimate skew statistics, computing hot keys and ``build_agg`` for the partition count that ``df`` requires."""
    default_partitions = get_shuffle_partitions(df)
    stats = _sketch_skew_stats(
        df, key, build_agg(default_partitions), default_partitions
    )
    num_partitions = estimate_partition_count(df, stats.rows) or default_partitions
    return (
        _sketch_skew_stats(df, key, build_agg(num_partitions), num_partitions)
        if num_partitions > default_partitions
        else stats
    )


def _sketch_skew_stats(
    df: DataFrame, key: str, extra_agg: Column, num_partitions: int
) -> SkewStats:
    top_k = min(4 * num_partitions, MAX_HOT_KEYS)
    sample, threshold = _sample_rows(df.filter(F.isnotnull(key)))
    if num_partitions <= _MAX_SKETCHES:
        sample = sample.coalesce(num_partitions)
    else:
        # A hot key holds at least a fixed fraction of all rows, so the shuffled sample need not grow with the table.
        fraction = min(1.0, top_k * _SAMPLES_PER_GROUP / max(sample.count(), 1))
        sample, threshold = (
            sample.sample(fraction, seed=1).repartition(_MAX_SKETCHES),
            threshold * fraction,
        )
    sketch = F.expr(f"approx_top_k({key}, {top_k}, {_COUNTERS_PER_KEY * top_k})")
    [(sample_size, frequent_items, agg_value)] = sample.agg(
        F.count("*"), sketch, extra_agg
    ).collect()
    hot_key_counts = {
        item: count
        for item, count in frequent_items
        if count > max(threshold, sample_size / top_k)
    }
    scale_factor = MAX_GROUP_ROWS.of(df.sparkSession) / threshold
    return SkewStats(
        {item: count * scale_factor for item, count in hot_key_counts.items()},
        sample_size * scale_factor,
        agg_value,
    )


def repartition_with_salting(df: DataFrame, key: str, *salt_cols: str) -> DataFrame:
    """Repartition ``df`` by ``key`` into partitions of bounded size, e.g. for a partitioned write with few files per key.

    Only hot keys are salted, into buckets of a quarter of a partition each. The salt hashes
    ``salt_cols`` and the input partition ID, so even identical rows can be split up.
    """
    stats = estimate_skew(df.select(key), key)
    if not (num_partitions := estimate_partition_count(df, stats.rows)):
        return df.hint("rebalance", key)
    if not stats.busy:
        return df.repartition(num_partitions, key)
    bucket_counts = [
        math.ceil(4 * num_partitions * row_count / stats.rows)
        for row_count in stats.rows_by_busy_key.values()
    ]
    num_buckets = F.map_from_arrays(F.lit(stats.busy), F.lit(bucket_counts))[F.col(key)]
    salt = F.when(
        F.col(key).isin(stats.busy),
        F.pmod(F.xxhash64(*salt_cols, F.spark_partition_id()), num_buckets),
    )
    return (
        df.withColumn("_piece", salt)
        .repartition(num_partitions, key, "_piece")
        .drop("_piece")
    )


def repartition_by_range(
    df: DataFrame, num_partitions: int | None, *order_by: Column | str
) -> DataFrame:
    """Range-partition ``df`` by ``order_by``. If ``num_partitions`` is None, Spark chooses the count."""
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def aggregate_with_range_partitioning(
    df: DataFrame, keys: list[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` with one shuffle that range-partitions ``df`` by ``keys`` into partitions of bounded size.

    ``aggregate`` must reduce rows with equal ``keys`` to one row, and accept its own output
    as input: hot groups are pre-aggregated so that their rows are not all shuffled to one task.
    ``df`` is scanned several times.
    """
    group_hash = F.xxhash64(*keys)
    stats = estimate_skew(df.select(group_hash.alias("group_hash")), "group_hash")
    if stats.busy:
        is_hot = group_hash.isin(stats.busy)
        df = df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))
    return aggregate(
        repartition_by_range(df, estimate_partition_count(df, stats.rows), *keys)
    )


def aggregate_with_hash_partitioning(
    df: DataFrame,
    num_partitions: int | None,
    keys: list[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate``, an aggregation by ``keys``, in ``num_partitions`` partitions, or let Spark choose if None.

    An explicit repartition shuffles rows before partial aggregation. The few hot groups therefore
    use the aggregation's own shuffle, whose map-side combine keeps them from overloading one task.
    """
    if not num_partitions:
        return aggregate(df)
    group_hash = F.xxhash64(*keys)
    hot_hashes = _sketch_skew_stats(
        df.select(group_hash.alias("group_hash")),
        "group_hash",
        F.lit(None),
        num_partitions,
    ).busy
    regular_result = aggregate(
        df.filter(~group_hash.isin(hot_hashes)).repartition(num_partitions, *keys)
    )
    return (
        regular_result.unionByName(aggregate(df.filter(group_hash.isin(hot_hashes))))
        if hot_hashes
        else regular_result
    )


def find_large_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``keys`` of groups estimated to exceed ``MAX_GROUP_ROWS``. The number of groups is unbounded."""
    sample, threshold = _sample_rows(df)
    return sample.groupBy(keys).count().filter(F.col("count") > threshold).drop("count")


def _sample_rows(df: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample of ``df`` and the ``MAX_GROUP_ROWS`` threshold scaled by the sampling fraction."""
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_GROUP / limit)
    return df.sample(fraction, seed=0), limit * fraction
