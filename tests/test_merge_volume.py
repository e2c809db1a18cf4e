"""Tests that upserting late readings does not reshuffle a merge table's existing rows. All readings are synthetic."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from furrow.families import GAS
from furrow.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, SMALL_FILE_BYTES
from furrow.operators.ranking import first_row_per_group
from furrow.operators.skew import aggregate_with_range_partitioning
from furrow.sources.batch_tables import BatchTable, SortedUpsertTable
from furrow.sources.tables import read_history
from furrow.streaming.ingest import FamilyTables, co2_zone_merge, share_merge_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from tests.fleets import START, write_fleet

SCHEMA = "key string, n bigint, day date"
DAY = START.date()


def greatest(df):
    return aggregate_with_range_partitioning(
        df,
        ["day", "key"],
        lambda candidates_df: first_row_per_group(
            candidates_df, ["day", "key"], [candidates_df.n.desc()]
        ),
    )


def test_merge_table_creation_uses_single_shuffle(
    spark, awkward_data, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        BatchTable,
        "write",
        lambda table, df, batch_id: plans.append(get_query_plan(df)),
    )
    FamilyTables(spark, GAS, str(tmp_path)).create_merged(
        read_history(spark, awkward_data, GAS)
    )
    assert [
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) for plan in plans
    ] == [1]


@pytest.mark.parametrize(
    "small_bytes, rivals, files", [(0, 6, 3), (1 << 20, 105, 2)], ids=["large", "small"]
)
def test_upsert_reprocesses_only_small_files_and_matching_rows(
    spark, tmp_path, configure, small_bytes, rivals, files
):
    configure({SMALL_FILE_BYTES.key: small_bytes})
    existing_rows = [(None, 1, DAY), *((str(n), 1, DAY) for n in range(100))]
    late_rows = [
        ("7", 0, DAY),
        (None, 2, DAY),
        ("new", 2, DAY),
        ("7", 2, DAY + timedelta(days=1)),
    ]
    table = SortedUpsertTable(spark, str(tmp_path / "table"), SCHEMA, "day", ["key"])
    row_counts = []
    table.create(spark.createDataFrame(existing_rows, SCHEMA).coalesce(1))
    table.upsert(
        spark.createDataFrame(late_rows, SCHEMA),
        0,
        lambda df: row_counts.append(df.count()) or greatest(df),
    )
    assert_same_rows(table.read(), existing_rows[1:] + late_rows[1:])
    assert (row_counts, len(list(Path(table.path).rglob("*.parquet")))) == (
        [rivals],
        files,
    )


@pytest.mark.parametrize("small_bytes", [0, 1 << 20], ids=["large", "small"])
def test_upsert_combine_does_not_rescan_existing_files(
    spark, tmp_path, configure, small_bytes
):
    configure({SMALL_FILE_BYTES.key: small_bytes})
    table = SortedUpsertTable(spark, str(tmp_path / "table"), SCHEMA, "day", ["key"])
    scanned_files = []
    table.create(
        spark.createDataFrame(
            [(None, 1, DAY), ("", None, DAY), ("a", 5, DAY), ("b", 1, DAY)], SCHEMA
        )
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def combine(df):
        scanned_files.append(df.inputFiles())
        return greatest(df)

    batches = [
        [(None, 2, DAY), (None, 2, DAY), ("a", None, DAY)],
        [],
        [("", 0, DAY), (None, 0, DAY)],
    ]
    for batch_id, late_rows in enumerate(batches):
        table.upsert(spark.createDataFrame(late_rows, SCHEMA), batch_id, combine)
    assert_same_rows(
        table.read(), [(None, 2, DAY), ("", 0, DAY), ("a", 5, DAY), ("b", 1, DAY)]
    )
    assert scanned_files == [[], [], []]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    "bitmap_bytes", [64, 1 << 20], ids=["crowded bitmap", "roomy bitmap"]
)
def test_merge_matches_reference_sql_when_copying_unchanged_rows(
    spark, awkward_data, configure, bitmap_bytes
):
    configure({SMALL_FILE_BYTES.key: 0, MAX_BROADCAST_BYTES.key: bitmap_bytes})
    assert_matches_sql(
        co2_zone_merge(spark, awkward_data), co2_zone_merge, awkward_data
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, configure):
    configure({MAX_GROUP_ROWS.key: 100})
    deduplicated_df = greatest(
        spark.range(3000).selectExpr(
            "if(id < 10, id, -1) AS key", "id AS n", "id div 3000 AS day"
        )
    )
    assert re.search(r"row_number\(\), 1, Partial", get_query_plan(deduplicated_df))
    assert sorted(collect_rows(deduplicated_df)) == [
        (-1, 2999, 0),
        *((n, n, 0) for n in range(10)),
    ]


def test_external_reader_avoids_one_task_per_hourly_partition(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 32,
            "spark.sql.files.minPartitionNum": 4,
        }
    )
    history = [("Sensor1", START + timedelta(hours=hour), 500.0) for hour in range(72)]
    data_dir = write_fleet(
        tmp_path, co2_history=history, co2_messages=[(0, 0, None, None, START, 0)]
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    expected = [
        ("co2", 0, DAY + timedelta(days=day), 24, 1, 24, 500.0) for day in range(3)
    ]
    assert_same_rows(share_merge_tables(spark, data_dir), expected)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) < 72
