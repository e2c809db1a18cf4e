from fractions import Fraction
from random import Random

import numpy as np
import pytest

from furrow.llm import jaccard_join
from furrow.llm.count_tree import CountTree
from furrow.llm.jaccard_join import (
    SHINGLE_COUNTERS,
    drop_near_duplicates,
    find_near_duplicates,
)
from furrow.llm.linking import MAX_TASK_EDGES, find_connected_components
from furrow.llm.queries import shingle_duplicates
from furrow.llm.tiles import MAX_BLOCK_ROWS, deal
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    brute_force_connected_components,
    generate_words,
    create_df_with_conflicting_columns,
)


def generate_near_duplicate_corpus() -> list[str]:
    """Generate texts where a third are near-duplicates of one text, many share a passage, and lengths straddle powers of two."""
    rng = Random(1)

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(1, 2), "xy"
            )
        return words

    hot_doc = generate_words(rng, 128)
    passage = generate_words(rng, 60)
    texts = [apply_random_edits(hot_doc, rng.randint(0, 3)) for _ in range(110)]
    texts += [passage + generate_words(rng, rng.randint(0, 25)) for _ in range(50)]
    for length in (1, 2, 3, 4, 6, 12, 33, 36, 66, 70, 260, 520):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(base, rng.randint(0, 1 + length // 40)) for _ in range(8)
        ]
        texts += [base[: length - num_dropped] for num_dropped in range(min(length, 7))]
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts] + [
        " ".join(hot_doc).upper()
    ]


def get_shingles(text: str, width: int) -> set:
    words = text.lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


@pytest.mark.parametrize(
    "words, threshold, limits",
    [
        (3, "0.9", {MAX_BLOCK_ROWS.key: 16}),
        (5, "0.8", {MAX_BLOCK_ROWS.key: 1024}),
        (1, "0.4", {MAX_BLOCK_ROWS.key: 40}),
        (5, "0.8", {SHINGLE_COUNTERS.key: 7}),
    ],
    ids=["small blocks", "large blocks", "single words", "few counters"],
)
def test_degrees_and_components_match_brute_force(
    spark, configure, words, threshold, limits
):
    configure(limits | {"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    texts = generate_near_duplicate_corpus()
    shingle_sets = [get_shingles(text, words) for text in texts]
    degrees, labels = brute_force_connected_components(
        shingle_sets,
        lambda a, b: Fraction(len(a & b), len(a | b)) >= Fraction(threshold),
    )
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    result = find_near_duplicates(docs, words=words, threshold=float(threshold))
    assert_same_rows(
        result, zip(range(len(texts)), map(len, shingle_sets), labels, degrees)
    )


def test_sample_data_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        shingle_duplicates(spark, sample_data), shingle_duplicates, sample_data
    )


def make_edge_case_rows() -> list[tuple]:
    long_text = " ".join(generate_words(Random(2), 400_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "É a"),
        (5, "é A"),
        (6, "twice"),
        (6, "twice"),
        (None, "TWICE"),
        (None, "x"),
    ]
    return rows + [
        (7, long_text),
        (8, long_text + " more"),
        (9, "a b c d e f g h"),
        (10, "a b c d e f g h i"),
        (11, "b c d e f g h"),
    ]


def test_assigns_group_to_each_edge_case_row(spark):
    result = find_near_duplicates(
        create_df_with_conflicting_columns(
            spark, make_edge_case_rows(), DOCUMENT_SCHEMA
        )
    )
    expected = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 0),
        (5, 1, 5, 0),
        (None, 1, None, 0),
    ]
    expected += [
        (6, 1, 6, 2),
        (6, 1, 6, 2),
        (None, 1, 6, 2),
        (7, 399_996, 7, 1),
        (8, 399_997, 7, 1),
    ]
    # A Jaccard similarity of 4/5 exactly meets the threshold, while 3/4 falls below it.
    assert_same_rows(result, expected + [(9, 4, 9, 1), (10, 5, 9, 1), (11, 3, 11, 0)])


def test_keeps_one_row_per_group_and_preserves_columns(spark_as_if_huge):
    rows = make_edge_case_rows()
    deduplicated = drop_near_duplicates(
        create_df_with_conflicting_columns(spark_as_if_huge, rows, DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        deduplicated,
        [
            (*rows[i], *CONFLICTING_COLUMN_NAMES)
            for i in (0, 1, 2, 3, 4, 5, 8, 9, 11, 13)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("split", [0, 3, 100])
def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold(split):
    rng = np.random.default_rng(split)
    centres = rng.poisson(2, (6, 32))[rng.integers(6, size=300)]
    points = (centres + (rng.random((300, 32)) < 0.3)).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2, dtype=np.int64)
    candidate_mask = np.triu(
        5 * overlap_bounds >= 4 * (sizes[:, None] + sizes - overlap_bounds), 1
    )[: split or None, split:]
    right_tree = CountTree(points[split:], sizes[split:])
    left_tree = CountTree(points[:split], sizes[:split]) if split else right_tree
    assert candidate_mask.any() and sorted(
        zip(*left_tree.join(right_tree, Fraction(4, 5)))
    ) == sorted(zip(*np.nonzero(candidate_mask)))


def test_contracts_path_and_star_graphs_across_tasks(spark, configure):
    configure({MAX_TASK_EDGES.key: 100})
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 300)]
    labels = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert len(labels) == 600
    assert (
        len({(node < 0, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2
    )


def test_tiling_pairs_dense_cluster_with_rest_of_cell_but_not_itself(spark, configure):
    configure({MAX_BLOCK_ROWS.key: 10})
    members = spark.range(5020).selectExpr(
        "0 AS cell", "id AS node", "if(id < 20, -1, 0) AS crowd"
    )
    tiles_per_node = dict(deal(members, ["cell"]).groupBy("node").count().collect())
    assert (
        len(tiles_per_node) == 5020
        and max(tiles_per_node[node] for node in range(20, 5020)) <= 3
    )


def test_large_near_duplicate_cluster_skips_pairwise_verification(spark, monkeypatch):
    def link_spy(tiled_rows, *args, original_link=jaccard_join.link):
        verified_row_counts.append(tiled_rows.count())
        return original_link(tiled_rows, *args)

    rng, verified_row_counts = Random(3), []
    hot_doc = generate_words(rng, 200)
    near_duplicates = [
        [*hot_doc[: n % 200], f"edit{n}", *hot_doc[n % 200 + 1 :]] for n in range(2000)
    ]
    texts = map(
        " ".join, near_duplicates + [generate_words(rng, 30) for _ in range(4000)]
    )
    monkeypatch.setattr(jaccard_join, "link", link_spy)
    result = find_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    ).drop("n_shingles")
    assert_same_rows(
        result, [(n, 0, 1999) if n < 2000 else (n, n, 0) for n in range(6000)]
    )
    assert verified_row_counts == [0]
