"""Suggest zones for unassigned temperature sensors by time series similarity.

Comparing every unassigned sensor with every zone would be quadratic in fleet size.
A locality-sensitive hashing (LSH) forest (Bawa, Condie and Ganesan, WWW 2005) generates
candidate zones instead: similar series tend to share long hash prefixes. In each tree,
a sensor is paired with the zones under the shortest prefix of its hash code whose bucket
is within the size limit, so the search adapts to the density of the fleet. Exact distances
are then computed for the candidates.

Sensors left unmatched have unusual time coverage. Two series with enough overlap must share
one of the rarest hours of each, so those hours identify every possible zone (prefix filtering).
Small candidate sets are compared directly; otherwise the forest is searched again with larger buckets.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.families import CLIMATE, TEMPERATURE
from furrow.operators.joins import Lookup, join_aggregates, union_by_name
from furrow.operators.ranking import first_row_per_group, top_n_per_group
from furrow.operators.series import hourly_means
from furrow.sources.files import checkpoint_reliably, materialize
from furrow.sources.tables import read_history

NUM_TREES = 12
MAX_ZONES_PER_BUCKET = 32

_WIDENING = 8
_CODE_BITS = 48
_BITS_PER_LEVEL = 2
# Hash quantisation width in degrees; series much closer than this usually hash to the same bit.
_BAND = 6.0
# Miscalibration shifts a series' level but not its shape, so the level gets half weight.
_LEVEL_WEIGHT = 0.5
# Longer series wrap modulo this many hours; a prime avoids aliasing with the daily cycle.
_FOLDED_HOURS = 251


def suggest_zones_for_unlisted(
    spark: SparkSession,
    data_dir: str,
    min_hours: int = 24,
    trees: int = NUM_TREES,
    bucket_zones: int = MAX_ZONES_PER_BUCKET,
    seed: int = 0,
) -> DataFrame:
    """Match each unassigned temperature sensor to the zone with the most similar hourly means.

    ``distance`` is the mean absolute difference over the ``shared_hours``.
    """
    daily_df = materialize(
        _build_daily_profiles(read_history(spark, data_dir, CLIMATE))
    )
    sensor_days_df = daily_df.where("zone_code IS NULL").selectExpr(
        "sensor_id", "day", "hours AS sensor_hours"
    )
    zone_days_df = daily_df.where("zone_code IS NOT NULL").selectExpr(
        "zone_code", "day", "hours AS zone_hours"
    )
    hashes_df = checkpoint_reliably(_with_hash_codes(daily_df, min_hours, trees, seed))

    zones_df = hashes_df.where("zone_code IS NOT NULL")
    unmatched_df = hashes_df.where("zone_code IS NULL")

    def find_nearest_zones(candidates_df: DataFrame) -> DataFrame:
        day_pairs_df = (
            candidates_df.distinct()
            .join(sensor_days_df, "sensor_id")
            .join(zone_days_df, ["zone_code", "day"])
        )
        return checkpoint_reliably(_closest(day_pairs_df, min_hours))

    match_dfs = [
        find_nearest_zones(_find_candidate_pairs(unmatched_df, zones_df, bucket_zones))
    ]
    unmatched_df = unmatched_df.join(match_dfs[0], "sensor_id", "left_anti")
    if unmatched_df.isEmpty():
        return match_dfs[0]

    rare_hours_df = materialize(_select_rarest_hours(daily_df, min_hours))
    zone_hours_df = rare_hours_df.where("zone_code IS NOT NULL").select(
        "zone_code", "hour"
    )
    sensor_hours_df = rare_hours_df.where("zone_code IS NULL").select(
        "sensor_id", "hour"
    )
    zone_counts_df = Lookup(
        checkpoint_reliably(zone_hours_df.groupBy("hour").count()), "hour"
    ).attach(sensor_hours_df, "inner")
    unmatched_df = checkpoint_reliably(
        unmatched_df.join(
            zone_counts_df.groupBy("sensor_id").agg(F.sum("count").alias("reach")),
            "sensor_id",
        )
    )
    while not unmatched_df.isEmpty():
        bucket_zones *= _WIDENING
        has_few_candidates = F.col("reach") <= trees * bucket_zones
        query_hours_df = sensor_hours_df.join(
            unmatched_df.where(has_few_candidates), "sensor_id", "left_semi"
        )
        overlap_pairs_df = join_aggregates(
            zone_hours_df, query_hours_df, ["hour"]
        ).select("sensor_id", "zone_code")
        match_dfs.append(
            find_nearest_zones(
                overlap_pairs_df.union(
                    _find_candidate_pairs(
                        unmatched_df.where(~has_few_candidates), zones_df, bucket_zones
                    )
                )
            )
        )
        unmatched_df = checkpoint_reliably(
            unmatched_df.where(~has_few_candidates).join(
                match_dfs[-1], "sensor_id", "left_anti"
            )
        )
    return union_by_name(match_dfs)


def _build_daily_profiles(history_df: DataFrame) -> DataFrame:
    """Return one row per ``day`` for each zone or unassigned sensor, with 24 nullable hourly means in ``hours``."""
    plausible_df = history_df.where(TEMPERATURE.is_plausible())
    assigned_sensors_df = (
        plausible_df.where("zone_code IS NOT NULL").select("sensor_id").distinct()
    )
    keyed_df = plausible_df.withColumn(
        "sensor_id", F.expr("if(zone_code IS NULL, sensor_id, NULL)")
    )
    pivot_sql = ", ".join(
        f"max(if(pmod(hour, 24) = {hour}, temperature, NULL))" for hour in range(24)
    )
    daily_df = (
        hourly_means(keyed_df, TEMPERATURE, "zone_code", "sensor_id")
        .groupBy("zone_code", "sensor_id", F.expr("floor(hour / 24)").alias("day"))
        .agg(F.expr(f"array({pivot_sql}) AS hours"))
    )
    unassigned_df = daily_df.where("zone_code IS NULL").join(
        assigned_sensors_df, "sensor_id", "left_anti"
    )
    return daily_df.where("zone_code IS NOT NULL").unionByName(unassigned_df)


def _explode_hours(days: DataFrame) -> DataFrame:
    exploded_df = days.selectExpr(
        "zone_code", "sensor_id", "day", "posexplode(hours)"
    ).where("col IS NOT NULL")
    return exploded_df.selectExpr(
        "zone_code", "sensor_id", "day * 24 + pos AS hour", "col AS temperature"
    )


def _select_rarest_hours(days: DataFrame, min_hours: int) -> DataFrame:
    """Return each series' hours, excluding the ``min_hours`` - 1 that are most frequent across all series."""
    hourly_df = _explode_hours(days).drop("temperature")
    frequencies_df = Lookup(
        checkpoint_reliably(hourly_df.groupBy("hour").count()), "hour"
    ).attach(hourly_df)
    frequency_rank = F.row_number().over(
        Window.partitionBy("zone_code", "sensor_id").orderBy(F.desc("count"), "hour")
    )
    return (
        frequencies_df.withColumn("place", frequency_rank)
        .where(f"place >= {min_hours}")
        .select(hourly_df.columns)
    )


def _with_hash_codes(
    days: DataFrame, min_hours: int, trees: int, seed: int
) -> DataFrame:
    """Hash each series of at least ``min_hours`` once per tree, deduplicating identical zones to the lowest ``zone_code``."""

    @F.pandas_udf("array<bigint>")
    def compute_lsh_codes(hours: pd.Series, deviations: pd.Series) -> pd.Series:
        rng = np.random.default_rng(seed)
        projections = rng.normal(size=(_FOLDED_HOURS + 1, trees * _CODE_BITS)) / _BAND
        offsets = rng.uniform(0, 2, trees * _CODE_BITS)

        def hash_series(hour: np.ndarray, deviation: np.ndarray) -> np.ndarray:
            level = deviation.mean()
            shape = np.bincount(
                hour % _FOLDED_HOURS, deviation - level, _FOLDED_HOURS
            ) / np.sqrt(len(hour))
            bits = (
                np.floor(
                    np.append(shape, _LEVEL_WEIGHT * level) @ projections + offsets
                ).astype(np.int64)
                & 1
            )
            return bits.reshape(trees, _CODE_BITS) @ (1 << np.arange(_CODE_BITS))

        return pd.Series(map(hash_series, hours, deviations))

    hourly_df = _explode_hours(days)
    # Hash deviations from the fleet mean so that a missing hour is treated as a typical one.
    fleet_means_df = checkpoint_reliably(
        hourly_df.groupBy("hour").agg(F.avg("temperature").alias("usual"))
    )
    series_df = (
        Lookup(fleet_means_df, "hour")
        .attach(hourly_df)
        .groupBy("zone_code", "sensor_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hour, temperature - usual AS deviation))) AS curve"
            )
        )
        .where(f"size(curve) >= {min_hours}")
        .groupBy("sensor_id", "curve")
        .agg(F.min("zone_code").alias("zone_code"))
    )
    return series_df.select(
        "zone_code",
        "sensor_id",
        compute_lsh_codes("curve.hour", "curve.deviation").alias("codes"),
    )


def _find_candidate_pairs(
    sensors: DataFrame, zones: DataFrame, bucket_zones: int
) -> DataFrame:
    """Return candidate (``sensor_id``, ``zone_code``) pairs, at most ``bucket_zones`` per sensor and tree.

    Zones with the same full hash code are too similar to distinguish, so oversized buckets are truncated.
    """

    def explode_prefixes(hashes_df: DataFrame, id_col: str) -> DataFrame:
        return (
            hashes_df.selectExpr(id_col, "posexplode(codes) AS (tree, code)")
            .withColumn(
                "depth",
                F.expr(f"explode(sequence(0, {_CODE_BITS}, {_BITS_PER_LEVEL}))"),
            )
            .selectExpr(
                id_col,
                "tree",
                "depth",
                f"shiftright(code, {_CODE_BITS} - depth) AS prefix",
            )
        )

    bucket_keys = ["tree", "depth", "prefix"]
    zone_prefixes_df = explode_prefixes(zones, "zone_code")
    eligible_buckets_df = (
        zone_prefixes_df.groupBy(bucket_keys)
        .count()
        .where(f"count <= {bucket_zones} OR depth = {_CODE_BITS}")
    )
    sensor_buckets_df = first_row_per_group(
        join_aggregates(
            explode_prefixes(sensors, "sensor_id"), eligible_buckets_df, bucket_keys
        ),
        ["sensor_id", "tree"],
        ["depth"],
    )
    zone_buckets_df = top_n_per_group(
        zone_prefixes_df, bucket_keys, [F.xxhash64("tree", "zone_code")], bucket_zones
    ).drop("position")
    return join_aggregates(sensor_buckets_df, zone_buckets_df, bucket_keys).select(
        "sensor_id", "zone_code"
    )


def _closest(day_pairs: DataFrame, min_hours: int) -> DataFrame:
    abs_diffs = [
        f"abs(sensor_hours[{hour}] - zone_hours[{hour}])" for hour in range(24)
    ]
    pair_stats_df = day_pairs.groupBy("sensor_id", "zone_code").agg(
        F.expr(
            f"sum({' + '.join(f'int({diff} IS NOT NULL)' for diff in abs_diffs)}) AS shared_hours"
        ),
        F.expr(
            f"sum({' + '.join(f'coalesce({diff}, 0)' for diff in abs_diffs)}) AS total"
        ),
    )
    eligible_df = pair_stats_df.where(f"shared_hours >= {min_hours}").selectExpr(
        "sensor_id", "zone_code", "shared_hours", "total / shared_hours AS distance"
    )
    return first_row_per_group(eligible_df, ["sensor_id"], ["distance", "zone_code"])
