from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from furrow.llm import exact_dedup
from furrow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from furrow.llm.queries import exact_duplicates
from tests.comparing import assert_matches_sql, assert_same_rows, get_query_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    is_jvm_only,
    create_df_with_conflicting_columns,
)

LONG_TEXT = "Long text " * 200_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "Éa"),
    (4, "ÉA"),
    (5, "éa"),
    (6, "twice"),
    (6, "twice"),
    (None, "TWICE"),
    (None, "x"),
]
EDGE_CASE_ROWS += [(7, LONG_TEXT), (-8, LONG_TEXT.upper()), (7, LONG_TEXT + ".")]


def test_sample_data_matches_reference_sql(spark, sample_data):
    result = exact_duplicates(spark, sample_data)
    assert_matches_sql(result, exact_duplicates, sample_data)
    assert is_jvm_only(result)


def test_flags_duplicates_in_edge_case_rows(spark):
    result = find_exact_duplicates(
        create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA),
        keep="largest",
    )
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    expected += [
        (6, 6, 3, True),
        (6, 6, 3, True),
        (None, 6, 3, False),
        (None, None, 1, True),
    ]
    expected += [(7, 7, 2, True), (-8, 7, 2, False), (7, 7, 1, True)]
    assert_same_rows(result.drop("text_sha256"), expected)
    assert (
        result.filter("doc_id = 4").first().text_sha256
        == sha256("Éa".encode()).hexdigest()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark_as_if_huge):
    deduplicated = drop_exact_duplicates(
        create_df_with_conflicting_columns(
            spark_as_if_huge, EDGE_CASE_ROWS, DOCUMENT_SCHEMA
        )
    )
    assert_same_rows(
        deduplicated,
        [
            (*EDGE_CASE_ROWS[i], *CONFLICTING_COLUMN_NAMES)
            for i in (0, 2, 4, 5, 8, 10, 11)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert (
        find_exact_duplicates(empty).collect()
        == drop_exact_duplicates(empty).collect()
        == []
    )


def test_multilevel_merge_handles_hot_key(spark_as_if_huge):
    docs = spark_as_if_huge.range(0, 600, 1, 11).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    result = find_exact_duplicates(docs, fan_in=2).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(result, [(n, n, 1) if n % 3 else (n, 0, 200) for n in range(600)])


def test_each_merge_level_uses_one_shuffle_and_sort_aggregation(spark):
    keys = [
        "int(id) AS run",
        "unhex(md5(string(id % 2))) AS digest",
        "id % 2 AS witness",
    ]
    merged = merge_runs(
        spark.range(9).selectExpr(*keys, "struct(id) AS identifier", "1 AS copies"),
        runs=9,
        fan_in=3,
    )
    plan = get_query_plan(merged).partition("\n\n")[0]
    assert "HashAggregate" not in plan and plan.count("Exchange") == 1 + 2
    assert_same_rows(
        merged.select("witness", "identifier.id", "copies"), [(0, 0, 5), (1, 1, 4)]
    )


def test_raises_on_fingerprint_collision(spark, monkeypatch):
    constant_fingerprint = F.lit(b"same").alias("digest"), F.lit(0).alias("witness")
    monkeypatch.setattr(exact_dedup, "_fingerprint", lambda text: constant_fingerprint)
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(
            spark.createDataFrame([(1, "one"), (2, "other")], DOCUMENT_SCHEMA)
        )
