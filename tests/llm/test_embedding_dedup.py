import math

import numpy as np
import pytest

from furrow.llm.binary_codes import HammingIndex, to_unit_vectors
from furrow.llm.embedding_dedup import find_near_duplicate_vectors
from furrow.llm.queries import embedding_duplicates
from furrow.llm.tiles import MAX_BLOCK_ROWS
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    brute_force_connected_components,
    create_df_with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_neighbours(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random neighbour of each unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    noise -= np.sum(noise * vectors, axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * to_unit_vectors(
        noise, vectors.shape[1]
    )


def create_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


@pytest.mark.parametrize("width, offset", [(64, 0.0), (300, 0.6)])
def test_high_recall_just_above_threshold_and_no_matches_just_below(
    spark, width, offset
):
    rng = np.random.default_rng(0)
    base = to_unit_vectors(rng.standard_normal((1000, width)) + offset, width)
    vectors = np.vstack(
        [
            base,
            generate_neighbours(base[:700], 0.9001, rng),
            generate_neighbours(base[700:], 0.8999, rng),
        ]
    )
    expected_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual_degrees = np.array(
        [
            row.n_links
            for row in find_near_duplicate_vectors(create_embeddings_df(spark, vectors))
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert expected_degrees.sum() == 1400 and (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.95


def test_dense_cluster_is_tiled_without_double_counting_edges(spark, configure):
    configure({MAX_BLOCK_ROWS.key: 20})
    rng = np.random.default_rng(1)
    base = to_unit_vectors(rng.standard_normal((200, 32)), 32)
    cluster = generate_neighbours(base[[0] * 100], 0.995, rng)
    vectors = np.vstack(
        [base, cluster, cluster[:10], generate_neighbours(base[1:30], 0.99, rng)]
    )
    degrees, labels = brute_force_connected_components(
        vectors, lambda a, b: a @ b >= 0.9
    )
    expected = [
        (vec_id, degree, label, vec_id == label)
        for vec_id, (degree, label) in enumerate(zip(degrees, labels))
    ]
    assert_same_rows(
        find_near_duplicate_vectors(create_embeddings_df(spark, vectors)), expected
    )


def test_invalid_vectors_have_no_matches_and_edge_case_rows_are_grouped(
    spark_as_if_huge,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [2.0, 4.0, 0.0]), (24, [-1.0, -2.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 24)
    ] + [(20, 3, 20, True)] * 2
    expected += [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            create_df_with_conflicting_columns(spark_as_if_huge, rows, EMBEDDING_SCHEMA)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )


def test_sample_data_matches_brute_force(spark, sample_data, sample_rows):
    rows = sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    vectors = [row["embedding"] for row in rows]
    degrees, labels = brute_force_connected_components(
        to_unit_vectors(vectors, len(vectors[0])), lambda a, b: a @ b >= 0.9
    )
    expected = [
        (vec_id, degree, ids[label], vec_id == ids[label])
        for vec_id, degree, label in zip(ids, degrees, labels)
    ]
    assert_same_rows(embedding_duplicates(spark, sample_data), expected)


def test_index_sized_for_large_table_has_balanced_bits_and_high_recall():
    rng = np.random.default_rng(2)
    vectors = to_unit_vectors(
        rng.standard_normal((3000, 64)) * np.geomspace(4, 1, 64) + 0.5, 64
    )
    index = HammingIndex.fit(
        vectors[:2000], rows=10**9, cosine=0.9, recall=0.99, seed=0
    )
    codes, buckets = index.encode(vectors[2000:])
    _, neighbour_buckets = index.encode(generate_neighbours(vectors[2000:], 0.9, rng))
    assert (
        index.substrings.shape[1] == 22
        and (buckets == neighbour_buckets).any(axis=1).mean() >= 0.95
    )
    assert np.abs(np.unpackbits(codes, axis=1).mean(axis=0) - 0.5).max() < 0.08
