"""Tests for tables written by micro-batches and their supporting directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from furrow.session import clone_session
from furrow.sources.batch_tables import AppendTable, SnapshotTable, UpsertTable
from furrow.sources.delta import build_merge_statement
from furrow.sources.files import (
    FileSystem,
    checkpoint_path,
    create_scratch_dir,
    get_shared_dir,
    table_path,
)
from furrow.sources.tables import write_table
from tests.comparing import assert_same_rows

SCHEMA = "key string, n bigint, day date"
MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def add_up(counts):
    return counts.groupBy("key", "day").agg(F.sum("n").alias("n"))


def create_counts_table(spark, base_dir: Path) -> UpsertTable:
    return UpsertTable(spark, str(base_dir / "counts"), SCHEMA, "day")


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_checkpoint_path_is_sibling_of_table_path():
    assert (
        checkpoint_path(table_path("s3a://farm/tables/", "readings"))
        == "s3a://farm/tables/readings_chk"
    )


def test_append_is_idempotent_per_batch(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    assert_same_rows(table.read(), [])
    for batch_id in (0, 1, 1):
        table.write(rows(("a", batch_id, MONDAY)), batch_id)
    assert_same_rows(table.read(), [("a", 0, MONDAY), ("a", 1, MONDAY)])
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.write(rows(("from a new checkpoint", 0, MONDAY)), 0)


def test_uncommitted_batch_is_ignored_after_restart(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        table.write(rows(("a", batch_id, MONDAY)), batch_id)
    next(tmp_path.glob("batch=1_*/_SUCCESS")).unlink()

    table = AppendTable(spark, table.path, SCHEMA)
    assert_same_rows(table.read(), [("a", 0, MONDAY)])
    table.write(rows(("a", 1, MONDAY)), 1)
    assert_same_rows(table.read(), [("a", 0, MONDAY), ("a", 1, MONDAY)])


@pytest.mark.parametrize("renames", range(4))
def test_upsert_applies_exactly_once_after_crash_between_renames(
    spark, tmp_path, rows, monkeypatch, renames
):
    batch_df = rows(("a", 1, MONDAY), ("a", 1, TUESDAY))
    remaining_renames = [FileSystem.rename] * renames
    create_counts_table(spark, tmp_path).create(batch_df)
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            FileSystem, "rename", lambda *args: remaining_renames.pop()(*args)
        )
        create_counts_table(spark, tmp_path).upsert(batch_df, 0, add_up)

    table = create_counts_table(spark, tmp_path)
    for _ in range(2):
        table.upsert(batch_df, 0, add_up)
    assert_same_rows(
        spark.read.parquet(table.path), [("a", 2, MONDAY), ("a", 2, TUESDAY)]
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = create_counts_table(spark, tmp_path)
    table.create(rows(("a", 1, MONDAY), ("a", 1, TUESDAY)))
    table.create(rows(("too late", 1, MONDAY)))
    files_before = list_data_files(table.path)
    table.upsert(rows(("a", 5, TUESDAY), ("b", 1, TUESDAY)), 0, add_up)
    assert_same_rows(
        table.read(), [("a", 1, MONDAY), ("a", 6, TUESDAY), ("b", 1, TUESDAY)]
    )
    assert {
        path.parent.name for path in list_data_files(table.path) ^ files_before
    } == {f"day={TUESDAY}"}


@pytest.mark.parametrize("day", [date.min, date(1582, 10, 10), date.max], ids=str)
def test_upsert_handles_extreme_dates_from_faulty_clocks(spark, tmp_path, rows, day):
    table = create_counts_table(spark, tmp_path)
    table.create(rows(("a", 1, day), ("a", 1, MONDAY)))
    assert (
        len(
            table.read_partitions(table.partitions_of(rows(("a", 2, day)))).inputFiles()
        )
        == 1
    )
    table.upsert(rows(("a", 2, day)), 0, add_up)
    assert_same_rows(table.read(), [("a", 3, day), ("a", 1, MONDAY)])


def test_replace_partition_clears_partition_when_no_rows_match(spark, tmp_path, rows):
    table = create_counts_table(spark, tmp_path)
    table.create(rows(("a", 1, MONDAY), ("a", 1, TUESDAY)))
    table.replace_partition(rows(("elsewhere", 9, MONDAY)), str(TUESDAY))
    assert_same_rows(table.read(), [("a", 1, MONDAY)])


def test_writer_removes_only_its_own_superseded_partitions(spark, tmp_path, rows):
    for batch_ids in ([0], range(1, 7)):
        table = create_counts_table(spark, tmp_path)
        for batch_id in batch_ids:
            table.upsert(rows(("a", 1, MONDAY)), batch_id, add_up)
    assert [
        len(list_data_files(directory))
        for directory in (table.path, table.superseded, tmp_path)
    ] == [1, 1, 3]
    assert_same_rows(table.read(), [("a", 7, MONDAY)])


def test_superseded_files_are_moved_out_of_table_across_restarts(spark, tmp_path, rows):
    for batch_id in range(10):
        table = create_counts_table(spark, tmp_path)
        table.upsert(rows(("a", 1, MONDAY)), batch_id, add_up)
    assert_same_rows(spark.read.parquet(table.path), [("a", 10, MONDAY)])
    assert len(list_data_files(tmp_path) - list_data_files(table.superseded)) == 1


def test_snapshot_retains_previous_version_for_batch_retry(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 2, 3, 3):
        table.write(rows(("a", batch_id, MONDAY)), batch_id)
    for reader in (table, SnapshotTable(spark, table.path, SCHEMA)):
        assert_same_rows(reader.read(), [("a", 3, MONDAY)])
        assert_same_rows(reader.read(before=3), [("a", 2, MONDAY)])
    assert len(list_data_files(tmp_path)) == 2


def test_unmanaged_directories_are_never_removed_or_overwritten(spark, tmp_path, rows):
    (tmp_path / "kept").touch()
    FileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(rows(("a", 1, MONDAY)), str(tmp_path))
    with pytest.raises(RuntimeError, match="no batch that wrote them"):
        UpsertTable(spark, str(tmp_path), SCHEMA, "day").upsert(
            rows(("a", 1, MONDAY)), 0, add_up
        )
    assert (tmp_path / "kept").exists()


def test_scratch_dir_is_under_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark)


def test_shared_dir_must_be_configured_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(yarn_session)


def test_merge_statement_parses(spark):
    statement = build_merge_statement(
        "missing_target", "missing_source", ["key"], "day", [str(MONDAY), str(TUESDAY)]
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.sql(statement)


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    session = clone_session(spark, {"spark.checkpoint.dir": str(tmp_path)})
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "true")
    assert clone_session(session, {}).conf.get("spark.checkpoint.dir") == str(tmp_path)
    assert spark.conf.get("spark.checkpoint.dir") != str(tmp_path)
