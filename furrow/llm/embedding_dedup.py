"""Near-duplicate embedding detection using learned binary codes, multi-index Hamming tables and exact reranking.

Identical vectors are collapsed into one node. Each node's code is assigned to one bucket
per table, where candidate pairs are selected by Hamming distance. Vectors are joined in
only for those candidates, then compared by cosine similarity. Large buckets are split
into tiles, never truncated.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.binary_codes import (
    CODE_BITS,
    HammingIndex,
    rescale_rows,
    to_unit_vectors,
)
from furrow.llm.crowds import CLUSTER_SAMPLE_SIZE, NO_CLUSTER, find_dense_clusters
from furrow.llm.frames import bounded_sample, column
from furrow.llm.linking import assign_nodes_by_digest, assign_components
from furrow.llm.tasks import SLICE_BYTES, with_arrow_columns
from furrow.llm.tiles import (
    MAX_BLOCK_ROWS,
    Pairs,
    Tile,
    deal,
    link,
    filter_candidate_nodes,
)

_CELL_KEYS = ["width", "table", "bucket"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors and return each input row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows match only if their double-precision cosine similarity is at least ``threshold``.
    The index is fitted on at most ``sample_size`` rows but covers all rows. It is sized to
    achieve ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs,
    and identical vectors always match. ``n_links`` counts direct matches with other rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that id.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements
    or with different dimensions. Duplicate rows match each other. ``component_id`` is null
    only if every id in the component is null. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    key = F.struct(column(id_col).cast("long").alias("id"))
    keyed_df = vectors.select(
        key.alias("key"), _valid_vector_or_null(column(vector_col)).alias("vector")
    )
    sample = _sample_unit_vectors(keyed_df.filter("vector IS NOT NULL"), sample_size)
    row_count = max(keyed_df.count(), 1)
    index = HammingIndex.fit(sample, row_count, threshold, recall, seed)
    centroids = _find_cluster_centroids(
        sample, threshold, MAX_BLOCK_ROWS.of(vectors.sparkSession) / row_count
    )

    rows_df = assign_nodes_by_digest(
        _encode_vectors(keyed_df, index, centroids, threshold)
    )
    nodes_df = rows_df.filter("represents")
    entries_df = nodes_df.select(
        "node",
        "code",
        "crowd",
        "width",
        F.posexplode("buckets").alias("table", "bucket"),
    )
    candidates_df = filter_candidate_nodes(
        deal(entries_df, _CELL_KEYS),
        _CELL_KEYS,
        partial(_find_candidate_pairs, index=index),
    )
    candidate_vectors_df = candidates_df.join(
        nodes_df.select("node", "code", "crowd", "vector", "copies"), "node"
    )
    forests_df = link(
        candidate_vectors_df,
        _CELL_KEYS,
        partial(_verify_candidate_pairs, index=index, threshold=threshold),
    )

    return assign_components(rows_df, forests_df).select(
        F.col("key.id").alias(id_col),
        "n_links",
        F.col("first.id").alias("component_id"),
        F.expr("key = first AS kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector if it is non-zero, finite and has no null elements, otherwise null.

    Spark orders NaN above infinity, so the upper bound also rejects NaN.
    """
    max_abs = F.greatest(
        F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
    )
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.when(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), vector)


def _sample_unit_vectors(valid_df: DataFrame, size: int) -> np.ndarray:
    """Return between one and ``size`` unit vectors, using the most common dimension in the sample."""
    vectors = list(
        bounded_sample(valid_df, size)
        .orderBy(F.xxhash64("key", "vector"))
        .toArrow()["vector"]
        .to_numpy()
    )
    vectors = (
        vectors
        or [np.array(row.vector) for row in valid_df.take(1)]
        or [np.ones(CODE_BITS)]
    )
    return to_unit_vectors(
        vectors, np.bincount([len(vector) for vector in vectors]).argmax()
    )


def _find_cluster_centroids(
    sample: np.ndarray, threshold: float, min_fraction: float
) -> np.ndarray:
    subsample = sample[:CLUSTER_SAMPLE_SIZE]
    means = [
        subsample[cluster].mean(axis=0)
        for cluster in find_dense_clusters(
            subsample @ subsample.T >= threshold, min_fraction
        )
    ]
    return to_unit_vectors(means, subsample.shape[1])


def _encode_vectors(
    df: DataFrame, index: HammingIndex, centroids: np.ndarray, threshold: float
) -> DataFrame:
    # Cluster members must be within half the threshold angle of the centroid, with a margin for rounding error.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    dim = centroids.shape[1]

    def encode_batch(batch: pa.Array) -> dict:
        unit_vectors = to_unit_vectors(list(batch.to_numpy(zero_copy_only=False)), dim)
        codes, buckets = index.encode(unit_vectors)
        cluster_ids = np.full(len(batch), NO_CLUSTER, np.int32)
        has_same_dim = batch.value_lengths().to_numpy() == dim
        row_indices, centroid_indices = np.nonzero(
            (unit_vectors @ centroids.T >= min_cosine) & has_same_dim[:, None]
        )
        cluster_ids[row_indices] = centroid_indices
        return {
            "code": pa.array(map(bytes, codes), pa.binary()),
            "buckets": list(buckets),
            "crowd": cluster_ids,
        }

    vector = F.col("vector")
    schema = "code binary, buckets array<long>, crowd int"
    digest = F.when(
        vector.isNotNull(),
        F.struct(*(F.xxhash64(F.lit(salt), vector) for salt in range(2))),
    )
    hashed_df = df.withColumns({"digest": digest, "width": F.size(vector)})
    return with_arrow_columns(
        hashed_df, F.coalesce(vector, F.array()), encode_batch, schema, SLICE_BYTES // 4
    )


def _find_candidate_pairs(tile: Tile, index: HammingIndex) -> Pairs:
    """Return pairs within the Hamming radius. A pair that collides in several tables is emitted only for the first."""
    codes = np.frombuffer(b"".join(tile["code"]), np.uint64).reshape(
        -1, CODE_BITS // 64
    )
    left_codes, right_codes = tile.sides(codes)
    distances = np.zeros((len(left_codes), len(right_codes)), np.uint16)
    for left_words, right_words in zip(left_codes.T, right_codes.T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    left, right = tile.pairs(distances <= index.radius)
    for earlier_table in range(tile["table"][0]):
        if not left.size:
            break
        buckets_differ = ((codes[left] ^ codes[right]) & index.mask(earlier_table)).any(
            axis=1
        )
        left = left[buckets_differ]
        right = right[buckets_differ]
    return left, right


def _verify_candidate_pairs(tile: Tile, index: HammingIndex, threshold: float) -> Pairs:
    left, right = _find_candidate_pairs(tile, index)
    vectors = rescale_rows(np.stack(tile["vector"]).astype(np.float64))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    left_vecs, right_vecs = tile.sides(vectors)
    is_match = (left_vecs @ right_vecs.T)[left, right - tile.split] / np.sqrt(
        squared_norms[left] * squared_norms[right]
    ) >= threshold
    return left[is_match], right[is_match]
