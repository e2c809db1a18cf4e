"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from furrow.catalog import all_jobs
from tests.comparing import get_query_plan

JOBS = all_jobs()


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "validate_temperature_humidity": 0,
        "common_readings": 0,
        "enrich_with_zones": 0,
        "encode_messages": 0,
        "flatten_registry": 0,
        "hourly_avg_temperature": 1,
        "normalize_sensor_ids": 1,
        "drop_resent_messages": 1,
        "approx_resend_rate": 1,
        "chart_points": 1,
        "frost_episodes": 1,
        "sensor_outages": 1,
        "smooth_co2_series": 1,
        "temperature_spikes": 1,
        "time_weighted_soil_moisture": 1,
    }.items(),
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_data, name, shuffles
):
    plan = get_query_plan(JOBS[name](spark, sample_data))
    assert count_operators(plan, "Exchange") == shuffles
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


def test_payload_is_split_once_and_columns_are_pruned(spark, sample_data):
    plan = get_query_plan(JOBS["hourly_avg_temperature"](spark, sample_data))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<payload:binary,record_time:timestamp>" in plan


def test_registry_document_is_parsed_once(spark, sample_data):
    assert (
        get_query_plan(JOBS["flatten_registry"](spark, sample_data)).count("from_json(")
        == 1
    )


def test_plausible_range_filters_are_pushed_down(spark, sample_data):
    plan = get_query_plan(JOBS["frost_episodes"](spark, sample_data))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(temperature,-40.0\), LessThanOrEqual",
        plan,
    )
    assert (
        "ReadSchema: struct<sensor_id:string,event_time:timestamp,temperature:double>"
        in plan
    )
