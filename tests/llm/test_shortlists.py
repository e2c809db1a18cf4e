import pytest

from furrow.llm.shortlists import MAX_FILTER_BYTES, KeyedLookup
from furrow.session import clone_session
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import is_jvm_only

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


def create_edge_case_tables(spark):
    """Create two tables with null, duplicate and hot join keys. The wide table reuses the filter's column names."""
    key_expr = (
        "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 3 = 0 THEN 7 ELSE id END AS key"
    )
    wide_df = spark.range(900).selectExpr(
        "id AS block", key_expr, "string(id) AS word0", "id AS `a.b`"
    )
    lookup_df = spark.range(0, 1400, 7).selectExpr(
        "nullif(least(id, 896), 0) AS key", "id AS note"
    )
    return wide_df, lookup_df


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_prefiltered_join_matches_plain_join(spark_as_if_huge, how):
    wide_df, lookup_df = create_edge_case_tables(spark_as_if_huge)
    joined_df = KeyedLookup(lookup_df, "key").attach(wide_df, how)
    expected_df = wide_df.join(lookup_df, "key", how)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df) and is_jvm_only(
        joined_df
    )
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize(
    "filter_bytes, broadcasts", [(200, True), (100, False), (0, False)]
)
def test_undersized_or_disabled_filter_drops_no_rows(
    spark_as_if_huge, filter_bytes, broadcasts
):
    wide_df, lookup_df = create_edge_case_tables(
        clone_session(spark_as_if_huge, {MAX_FILTER_BYTES.key: filter_bytes})
    )
    joined_df = KeyedLookup(lookup_df, "key").attach(wide_df, "left")
    assert ("Broadcast" in get_query_plan(joined_df)) == broadcasts
    assert_same_rows(joined_df, wide_df.join(lookup_df, "key", "left"))


def test_empty_lookup_matches_no_rows(spark_as_if_huge):
    wide_df, lookup_df = create_edge_case_tables(spark_as_if_huge)
    empty_lookup = KeyedLookup(lookup_df.limit(0), "key")
    assert empty_lookup.attach(wide_df).isEmpty()
    assert_same_rows(
        empty_lookup.attach(wide_df, "left_anti").select("block"),
        wide_df.select("block"),
    )


def test_filter_drops_most_unmatched_rows_before_shuffle(spark_as_if_huge):
    wide_df = spark_as_if_huge.range(100_000).toDF("key")
    lookup = KeyedLookup(wide_df.filter("key % 20 = 0"), "key")
    assert lookup.attach(wide_df).count() == 5000
    assert lookup._probe(wide_df, "left_semi").count() < 5000 + 0.02 * 95_000
