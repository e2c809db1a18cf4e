"""Resample sources to target mixture weights using only built-in Spark functions.

A source's sampling rate is its target token count divided by its total token count.
Each document is emitted floor(rate) times, plus once more if a uniform random value
seeded by its id is below the fractional part of the rate.

Scales to any number of sources: they are ranked and weighted with distributed
aggregations, and broadcast only if their measured size allows. Documents are never grouped.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import (
    column,
    unique_column_name,
    materialise_for_join,
    text_or_empty,
    deterministic_uniform,
)
from furrow.sources.files import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Add the per-source ``source_size`` and ``target``, and ``copies``, the number of times to emit each document.

    ``size`` is a document's token count. ``budget`` times the total token count is allocated by
    ``weights``: either a mapping by source name, defaulting to 0, or a sequence cycled over
    the sources in code point order, nulls last. Targets are capped at ``max_repeats`` times
    the source size, and any excess is redistributed by weight to the other sources, up to their caps.

    Each source is sampled with the seed in ``seeds`` that comes closest to its target, which matters
    for sources with few, unevenly sized documents. Results are deterministic regardless of partitioning.

    Null is treated as its own source, and a null size as 0. A source with no tokens has target
    0 and no copies. Duplicate rows are all counted and sampled identically. Rows with a null id
    use their size as the sampling key. Empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not seeds or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "give at least one weight and one seed, and no negative weight, budget or max_repeats"
        )
    size = F.coalesce(size.cast("long"), F.lit(0))
    source_key = F.struct(
        column(source_col).isNull().alias("missing"),
        text_or_empty(source_col).alias("name"),
    )
    sampling_key = F.when(
        column(id_col).isNotNull(), F.xxhash64(column(id_col))
    ).otherwise(F.xxhash64(size))

    doc_sizes = materialize(
        docs.select(
            source_key.alias("source"), size.alias("size"), sampling_key.alias("ticket")
        )
    )
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    rates = materialise_for_join(_with_sampling_rates(sources, budget, max_repeats))

    plan_col = unique_column_name(docs, "plan")
    plans = materialise_for_join(
        _with_best_seed(doc_sizes, rates, seeds).select(F.struct("*").alias(plan_col))
    )
    plan = F.col(plan_col)
    copies = _sample_copy_count(plan.rate, sampling_key, plan.seed)
    planned_docs = docs.join(plans, source_key == plan.source)
    return planned_docs.withColumns(
        {"source_size": plan.source_size, "target": plan.target, "copies": copies}
    ).drop(plan_col)


def explode_copies(planned_docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode each ``plan_mix`` row into ``copies`` rows with a zero-based ``copy`` index.

    With ``keep_unused``, rows with no copies are emitted once with a null ``copy``.
    """
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return planned_docs.withColumn(
        "copy",
        F.explode_outer(copy_indices) if keep_unused else F.explode(copy_indices),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Return the resampled corpus with the same columns as ``docs``. See ``plan_mix`` for behaviour and options."""
    packed = docs.select(
        F.struct("*").alias("row"),
        column(id_col).alias("id"),
        column(source_col).alias("source"),
        size.alias("size"),
    )
    return explode_copies(
        plan_mix(packed, weights, F.col("size"), "id", "source", **options)
    ).select("row.*")


def _sample_copy_count(rate: Column, sampling_key: Column, seed: Column) -> Column:
    return F.floor(rate) + (
        deterministic_uniform(sampling_key, seed) < rate - F.floor(rate)
    ).cast("long")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column, materialising ``sources`` first because it is read repeatedly."""
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        if named_weights := {
            name: float(value) for name, value in weights.items() if name is not None
        }:
            weight_map = F.map_from_arrays(
                F.lit(list(named_weights)), F.lit(list(named_weights.values()))
            )
            weight = F.coalesce(
                F.try_element_at(weight_map, F.col("source.name")), weight
            )
        weight = F.when(F.col("source.missing"), float(weights.get(None, 0))).otherwise(
            weight
        )
        return materialize(sources).withColumn("weight", weight)
    weight_array = F.lit([float(value) for value in weights])
    return _with_source_index(sources).withColumn(
        "weight", weight_array[(F.col("place") % len(weights)).cast("int")]
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add each source's zero-based sort index as ``place``. Collects only one summary row per sorted partition."""
    id_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_sources = materialize(sources.orderBy("source").withColumns(id_columns))
    partition_stats = sorted(
        sorted_sources.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    start_indices = accumulate((count for _, _, count in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    }
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_sources.withColumn(
        "place", F.col("serial") + offset_array[F.col("part")]
    )


def _with_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute rates by water-filling: raise tokens per unit weight until uncapped sources absorb the remaining budget."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    target = F.least(cap, weight * tokens_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_best_seed(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        sampled_tokens = F.sum(
            F.col("size") * _sample_copy_count(F.col("rate"), F.col("ticket"), seed)
        )
        return F.struct(
            F.abs(sampled_tokens - F.col("target")).alias("miss"), seed.alias("seed")
        )

    best_trial = F.array_min(
        F.array(*(evaluate_seed(F.lit(seed).cast("long")) for seed in seeds))
    )
    return (
        doc_sizes.join(rates, "source")
        .groupBy(*rates.columns)
        .agg(best_trial["seed"].alias("seed"))
    )
