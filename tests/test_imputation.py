"""Tests for humidity imputation when a fleet's daily aggregates are too large to broadcast."""

from furrow.limits import MAX_BROADCAST_BYTES
from furrow.models.imputation import impute_humidity
from furrow.operators import joins
from tests.comparing import assert_same_rows, get_query_plan


def test_daily_aggregates_are_joined_once_without_replication_for_low_volume_sensors(
    spark, awkward_data, configure, monkeypatch
):
    salt_counts = []
    original_salted_join = joins.salted_join

    def salted_join_spy(*args, salts=joins.SALT_BUCKETS):
        salt_counts.append(salts)
        return original_salted_join(*args, salts=salts)

    broadcast_result_df = impute_humidity(spark, awkward_data)
    configure({MAX_BROADCAST_BYTES.key: -1})
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    shuffle_result_df = impute_humidity(spark, awkward_data)
    assert salt_counts == [1] and "Join" not in get_query_plan(shuffle_result_df)
    assert not shuffle_result_df.isEmpty()
    assert_same_rows(shuffle_result_df, broadcast_result_df)
