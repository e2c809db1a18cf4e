from collections import Counter

import pytest
from pyspark.sql import functions as F

from furrow.llm.mixing import mix_sources, plan_mix, word_count
from furrow.llm.queries import source_mix
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    is_jvm_only,
    create_df_with_conflicting_columns,
)

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def get_mix_targets(spark, sizes: dict, weights, **options) -> dict:
    docs = spark.createDataFrame(
        [
            (doc_id, *source_and_size)
            for doc_id, source_and_size in enumerate(sizes.items())
        ],
        DOC_SIZE_SCHEMA,
    )
    return dict(
        plan_mix(docs, weights, F.col("size"), **options)
        .select("source", "target")
        .collect()
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sizes = dict.fromkeys([None, "😀", "￮", "a", "Z", ""], 800)
    expected = {"": 1500, "Z": 600, "a": 300, "￮": 1500, "😀": 600, None: 300}
    assert get_mix_targets(spark, sizes, (5, 2, 1)) == pytest.approx(expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The initial allocation gives b 250, below its cap of 300. It only exceeds the cap once a's excess is redistributed.
    assert get_mix_targets(
        spark, {"a": 10, "b": 100, "c": 890}, (5, 2, 1)
    ) == pytest.approx({"a": 30, "b": 300, "c": 670})


def test_named_weights_exclude_unlisted_sources_even_with_unused_budget(spark):
    targets = get_mix_targets(
        spark, {"a": 10, None: 20, "c": 970}, {"a": 1, None: 1}, max_repeats=2
    )
    assert targets == pytest.approx({"a": 20, None: 40, "c": 0})


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark_as_if_huge):
    docs = spark_as_if_huge.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', 'rest') AS source"
    )
    mix_plan = plan_mix(docs, {"hot": 3, "rest": 1}, F.lit(1), seeds=[7])
    counts = {
        (source, copies): count
        for source, copies, count in mix_plan.groupBy("source", "copies")
        .count()
        .collect()
    }
    expected = {
        ("hot", 2): 7500,
        ("hot", 3): 2500,
        ("rest", 0): 12_500,
        ("rest", 1): 7500,
    }
    assert counts == pytest.approx(expected, abs=200)
    assert_same_rows(
        plan_mix(docs.repartition(5), {"hot": 3, "rest": 1}, F.lit(1), seeds=[7]),
        mix_plan,
    )


def test_sampled_size_per_source_is_close_to_target(spark, sample_data, sample_rows):
    result = source_mix(spark, sample_data)
    rows, sampled_sizes = result.collect(), Counter()
    assert is_jvm_only(result)
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in sample_rows("documents")
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    for row in rows:
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    long_text = "word\x0b" * 200_000
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "a", "x y"),
        (3, "a", long_text),
        (3, "a", long_text),
    ]
    rows += [(4, "b", long_text + long_text + "x\xa0y z"), (5, None, " ")]
    docs = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, source string, text string"
    )
    assert_same_rows(
        mix_sources(docs, {"a": 1, None: 1}, word_count("text")),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:5]] * 2,
    )
    assert mix_sources(docs.limit(0), (5, 2, 1), word_count("text")).collect() == []
