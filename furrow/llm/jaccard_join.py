"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Convert each text to a set of shingle hashes and a count vector. Collapse identical sets into one node.
2. Partition nodes into cells so that every similar pair shares a cell. A single tree over the whole
   corpus would not fit in one task, and its upper bounding boxes would overlap too much to prune anything.
3. In each cell, bound the intersection sizes with an R-tree over the count vectors. This shuffles only vectors.
4. Rebuild the candidate nodes' shingle sets from their texts and verify the candidate pairs.

Partitioning relies on prefix filtering: under any fixed shingle order, similar sets
share a shingle in their prefixes. Shingles are ordered by ascending corpus frequency,
so common boilerplate does not put documents in the same cell. ``tiles`` handles cells
too large for one task, and ``crowds`` handles very large clusters of near duplicates.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.limits import ConfigLimit
from furrow.llm.count_tree import CountTree, reaches
from furrow.llm.crowds import CLUSTER_SAMPLE_SIZE, NO_CLUSTER, find_dense_clusters
from furrow.llm.frames import bounded_sample, row_key
from furrow.llm.linking import assign_nodes_by_digest, assign_components
from furrow.llm.shortlists import KeyedLookup, apply_dedup_decisions
from furrow.llm.tasks import (
    with_arrow_columns,
    count_buckets,
    iter_slices,
    sanitise_text,
)
from furrow.llm.text import build_shingle_sets
from furrow.llm.tiles import (
    MAX_BLOCK_ROWS,
    Pairs,
    Tile,
    deal,
    link,
    filter_candidate_nodes,
)
from furrow.sources.files import materialize

# Number of counters used to estimate shingle frequencies, at eight bytes each per task. Larger corpora need more
# counters to keep boilerplate out of the cells. The value does not affect which documents match.
SHINGLE_COUNTERS = ConfigLimit("spark.furrow.shingleCounters", 1 << 22)

_CELL_KEYS = ["cell"]
_BLOCK_SHINGLES = 500_000
_MIN_COUNT_VECTOR_DIM = 32
_MATRIX_ENTRIES = 1 << 22

# Maximum size in bytes of a sampled text collected for cluster detection. Longer texts are still joined, in tiles.
_MAX_CENTROID_SHINGLES = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Group near-duplicate documents and return each input row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct shingles of ``words`` words, with A-Z lower-cased;
    a shorter text forms a single shingle. Two documents match if the Jaccard similarity of their
    shingle sets is at least ``threshold``, with no false negatives. ``n_links`` counts direct
    matches with other rows, and ``component_id`` is the smallest id in the connected component.

    Texts that are null or contain no words have no shingles and never match. Duplicate rows match each other.
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    return _run_similarity_join(docs, id_col, text_col, words, threshold).select(
        F.col("key.id").alias(id_col),
        F.expr("size AS n_shingles"),
        F.expr("first.id AS component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` component, choosing the smallest id."""
    decisions_df = _run_similarity_join(
        docs, id_col, text_col, words, threshold
    ).selectExpr("key", "key = first AS kept")
    return apply_dedup_decisions(docs, row_key(id_col, text_col), decisions_df)


def _run_similarity_join(
    docs: DataFrame, id_col: str, text_col: str, words: int, min_similarity: float
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    texts_df = docs.select(
        row_key(id_col, text_col).alias("key"), sanitise_text(text_col).alias("text")
    )
    rows_df = assign_nodes_by_digest(_build_text_profiles(texts_df, words, threshold))
    nodes_df = rows_df.filter("represents")

    cell_members_df = materialize(
        _assign_cells(nodes_df).join(
            nodes_df.select("node", "size", "counts", "crowd"), "node"
        )
    )
    tiled_df = deal(cell_members_df, _CELL_KEYS, F.col("size") / _BLOCK_SHINGLES)
    candidates_df = materialize(
        filter_candidate_nodes(
            tiled_df, _CELL_KEYS, partial(_find_candidate_pairs, threshold=threshold)
        )
    )

    candidate_texts_df = candidates_df.join(
        _join_candidate_texts(candidates_df, nodes_df, texts_df), "node"
    )
    forests_df = link(
        candidate_texts_df,
        _CELL_KEYS,
        partial(_verify_candidate_pairs, words=words, threshold=threshold),
    )
    return assign_components(rows_df, forests_df)


def _build_text_profiles(
    texts_df: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Compute each text's ``size``, ``digest``, count vector, cluster id (``crowd``) and prefix ``probes``."""
    counters = SHINGLE_COUNTERS.of(texts_df.sparkSession)

    def iter_counter_indices(batch: pa.RecordBatch):
        return (
            _get_counter_indices(
                np.concatenate(build_shingle_sets(chunk, words)), counters
            )
            for chunk in iter_slices(batch["text"])
        )

    bucket_counts = count_buckets(
        texts_df.select("text"), iter_counter_indices, counters
    )
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    frequencies_bc = broadcast(
        bucket_counts.astype(np.min_scalar_type(bucket_counts.max()))
    )
    centroids_bc = broadcast(_find_cluster_centroids(texts_df, words, threshold))

    def profile_batch(batch: pa.Array) -> dict:
        sets = build_shingle_sets(batch, words)
        return {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles) if shingles.size else None
                    for shingles in sets
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [_build_count_vector(shingles).tobytes() for shingles in sets],
                pa.binary(),
            ),
            "crowd": pa.array(
                [
                    _assign_cluster(shingles, centroids_bc.value, threshold)
                    for shingles in sets
                ],
                pa.int32(),
            ),
            "probes": pa.array(
                [
                    _build_prefix_probes(shingles, frequencies_bc.value, threshold)
                    for shingles in sets
                ],
                pa.list_(pa.int64()),
            ),
        }

    schema = "size long, digest binary, counts binary, crowd int, probes array<long>"
    return with_arrow_columns(texts_df, F.col("text"), profile_batch, schema).drop(
        "text"
    )


def _find_cluster_centroids(
    texts_df: DataFrame, words: int, threshold: Fraction
) -> list[np.ndarray]:
    """Return a centroid for each near-duplicate cluster estimated to exceed one block.

    A centroid is the set of shingles present in a majority of the cluster's sampled members.
    """
    min_fraction = MAX_BLOCK_ROWS.of(texts_df.sparkSession) / max(texts_df.count(), 1)
    if min_fraction > 1:
        return []
    sample_df = (
        bounded_sample(texts_df, CLUSTER_SAMPLE_SIZE)
        .filter(F.octet_length("text") <= _MAX_CENTROID_SHINGLES)
        .select("text")
    )
    chunks = iter_slices(sample_df.toArrow()["text"].combine_chunks())
    if not (
        sets := [
            shingle_set
            for chunk in chunks
            for shingle_set in build_shingle_sets(chunk, words)
            if shingle_set.size
        ]
    ):
        return []
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    centroids = []
    adjacency = reaches(
        _compute_intersection_matrix(sets, 0), sizes[:, None] + sizes, threshold
    ) | np.eye(len(sets), dtype=bool)
    for cluster in find_dense_clusters(adjacency, min_fraction):
        shingles, doc_counts = np.unique(
            np.concatenate([sets[member] for member in cluster]), return_counts=True
        )
        centroids.append(shingles[2 * doc_counts > len(cluster)])
    return centroids


def _assign_cluster(
    shingles: np.ndarray, centroids: list[np.ndarray], threshold: Fraction
) -> int:
    for cluster_id, centroid in enumerate(centroids):
        meets_threshold = partial(
            reaches, sizes=len(shingles) + len(centroid), threshold=(1 + threshold) / 2
        )
        if meets_threshold(min(len(shingles), len(centroid))) and meets_threshold(
            _intersection_size(shingles, centroid)
        ):
            return cluster_id
    return NO_CLUSTER


def _get_counter_indices(shingles: np.ndarray, counters: int) -> np.ndarray:
    return ((shingles >> 32) * np.uint64(counters) >> 32).view(np.int64)


def _build_prefix_probes(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build probe keys from the set's prefix.

    The prefix is emitted once per power-of-two size class that the smaller set of a matching pair could fall into.
    """
    min_overlap = math.ceil(threshold * len(shingles))
    counts = frequencies.take(_get_counter_indices(shingles, len(frequencies)))
    prefix_indices = np.argsort(counts, kind="stable")[
        : len(shingles) - min_overlap + 1
    ]
    size_classes = np.arange(min_overlap.bit_length(), len(shingles).bit_length() + 1)
    return (shingles[prefix_indices].view(np.int64) + size_classes[:, None]).ravel()


def _assign_cells(nodes_df: DataFrame) -> DataFrame:
    """Assign nodes that share a probe to a cell keyed by their smallest node id.

    Near duplicates share many probes, but most have the same smallest node, so they co-occur in few cells.
    Most probes belong to a single node and are filtered out before the second shuffle.
    """
    postings_df = nodes_df.select("node", F.explode("probes").alias("probe"))
    probe_cells_df = postings_df.groupBy("probe").agg(
        F.min("node").alias("cell"), F.count("*").alias("n")
    )
    cell_lookup = KeyedLookup(probe_cells_df.filter("n > 1").drop("n"), "probe")
    return cell_lookup.attach_by_shuffle(postings_df).select("cell", "node").distinct()


def _get_count_vector_dim(size: int) -> int:
    """Return the count vector dimension. It scales with set size because the overlap bound loosens as buckets fill up."""
    return max(_MIN_COUNT_VECTOR_DIM, 1 << int(size).bit_length() >> 1)


def _build_count_vector(shingles: np.ndarray) -> np.ndarray:
    dim = _get_count_vector_dim(len(shingles))
    counts = np.bincount(shingles.view(np.int64) & (dim - 1), minlength=dim)
    return counts.astype(np.min_scalar_type(counts.max()))


def _find_candidate_pairs(tile: Tile, threshold: Fraction) -> Pairs:
    """Return the pairs left after R-tree pruning. Vectors are reduced to the tile's smallest dimension by summing buckets."""
    sizes = tile["size"]
    vectors = (
        np.frombuffer(raw, f"u{len(raw) // _get_count_vector_dim(size)}")
        for raw, size in zip(tile["counts"], sizes)
    )
    points = np.empty((len(sizes), _get_count_vector_dim(sizes.min())), np.uint32)
    for point, vector in zip(points, vectors):
        vector.reshape(-1, len(point)).sum(axis=0, out=point)
    points = points.astype(np.min_scalar_type(points.max()))
    left_side, right_side = zip(tile.sides(points), tile.sides(sizes))
    tree = CountTree(*left_side)
    left, right = tree.join(CountTree(*right_side) if tile.split else tree, threshold)
    return left, right + tile.split


def _join_candidate_texts(
    candidates_df: DataFrame, nodes_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Return each candidate node with its ``text`` and the ``cells`` in which it is a candidate."""
    cells_df = candidates_df.groupBy("node").agg(F.collect_set("cell").alias("cells"))
    candidate_nodes_df = cells_df.join(
        nodes_df.select("node", "key", "size", "counts", "crowd", "copies"), "node"
    )
    candidate_texts_df = KeyedLookup(
        candidate_nodes_df.select("key", "node"), "key"
    ).attach(texts_df)
    return (
        candidate_texts_df.groupBy("node")
        .agg(F.first("text").alias("text"))
        .join(candidate_nodes_df.drop("key"), "node")
    )


def _verify_candidate_pairs(tile: Tile, words: int, threshold: Fraction) -> Pairs:
    """Return pairs that meet the Jaccard threshold. A pair that shares several cells is emitted only for the first."""
    left, right = _find_candidate_pairs(tile, threshold)
    cell = tile["cell"][0]
    is_first_cell = (
        _compute_intersection_sizes(
            tile, [cells[cells < cell] for cells in tile["cells"]], left, right
        )
        == 0
    )
    left = left[is_first_cell]
    right = right[is_first_cell]
    if not left.size:
        return left, right
    overlaps = _compute_intersection_sizes(
        tile,
        build_shingle_sets(pa.array(tile["text"], pa.large_string()), words),
        left,
        right,
    )
    is_match = reaches(overlaps, tile["size"][left] + tile["size"][right], threshold)
    return left[is_match], right[is_match]


def _compute_intersection_sizes(
    tile: Tile, sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size: individually if there are few pairs, otherwise by matrix multiplication."""
    if len(left) <= len(sets):
        return np.array(
            [_intersection_size(sets[i], sets[j]) for i, j in zip(left, right)],
            np.int64,
        )
    return _compute_intersection_matrix(sets, tile.split)[left, right - tile.split]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.intersect1d(left, right, assume_unique=True).size


def _compute_intersection_matrix(sets: Sequence[np.ndarray], split: int) -> np.ndarray:
    """Compute intersection sizes between ``sets[:split]`` and ``sets[split:]`` using incidence matrices.

    If ``split`` is 0, every set is compared with every other set.
    """
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[token_ids] > 1
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
    col_indices = (np.cumsum(counts > 1) - 1)[token_ids[is_shared]]
    num_cols = np.count_nonzero(counts > 1)
    chunk_width = max(1, min(num_cols, _MATRIX_ENTRIES // len(sets)))

    overlaps = np.zeros((split or len(sets), len(sets) - split), np.int64)
    for start in range(0, num_cols, chunk_width):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_width)
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += (incidence[: split or None] @ incidence[split:].T).astype(np.int64)
    return overlaps
