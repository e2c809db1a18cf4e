"""Run NumPy over Arrow batches inside Spark tasks with bounded memory."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.frames import text_or_empty, with_struct_fields
from furrow.llm.ragged import lengths_to_offsets

# Intermediate arrays take about 30 times the size of the text slice.
SLICE_BYTES = 1 << 20

_COUNTERS_PER_ROW = 4096
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(name: str) -> Column:
    """Make a text column safe for Arrow by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``limit`` bytes or list items. An oversized value gets its own slice."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield values[start:end]
        start = end


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute_fields: Callable[[pa.Array], dict],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``compute_fields`` to slices of ``input_col``.

    Only ``input_col`` is sent to Python, and nothing is shuffled.
    """

    def compute(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_fields(chunk))
            for chunk in iter_slices(values, limit)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    _prepare_workers(df.sparkSession)
    return with_struct_fields(df, F.arrow_udf(compute, schema)(input_col))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with the workers configured to import this package."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def count_buckets(
    df: DataFrame,
    get_bucket_ids: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_buckets: int,
) -> np.ndarray:
    """Count the occurrences of each bucket id that ``get_bucket_ids`` returns across all rows.

    Each task builds a local histogram. The histograms are split into chunks, shuffled and
    summed, so the driver collects exactly one histogram regardless of the number of tasks.
    """
    shape = (-(-n_buckets // _COUNTERS_PER_ROW), _COUNTERS_PER_ROW)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(shape, np.int64)
        for batch in batches:
            for bucket_ids in get_bucket_ids(batch):
                np.add.at(histogram.ravel(), bucket_ids, 1)
        yield _pack_counter_chunks(
            {
                chunk_id: histogram[chunk_id]
                for chunk_id in np.flatnonzero(histogram.any(axis=1))
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_counter_chunks(_sum_counter_chunks(batches))

    schema = "stretch int, counts binary"
    totals = map_batches(
        map_batches(df, count_partition, schema).repartition("stretch"),
        merge_counts,
        schema,
    )
    histogram = np.zeros(shape, np.int64)
    for chunk_id, counts in _sum_counter_chunks(totals.toArrow().to_batches()).items():
        histogram[chunk_id] = counts
    return histogram.ravel()[:n_buckets]


def _pack_counter_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialise each chunk of counters using the smallest dtype that fits its values."""
    packed = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for counts in chunks.values()
    ]
    columns = {
        "stretch": pa.array(list(chunks), pa.int32()),
        "counts": pa.array(packed, pa.binary()),
    }
    return pa.record_batch(columns)


def _sum_counter_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = defaultdict(lambda: np.zeros(_COUNTERS_PER_ROW, np.uint64))
    for batch in batches:
        for chunk_id, counts in zip(*batch.to_pydict().values()):
            totals[chunk_id] += np.frombuffer(
                counts, f"u{len(counts) // _COUNTERS_PER_ROW}"
            )
    return totals


def _prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, and add this checkout to the workers' PYTHONPATH."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*paths, str(Path(__file__).parents[2])])
    )
