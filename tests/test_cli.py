"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from furrow.catalog import all_jobs
from furrow.cli import main
from furrow.functions.clock import MINUTE
from furrow.plans.agronomy import frost_episodes
from furrow.plans.maintenance import backfill_stored_day
from furrow.services import SERVICES
from furrow.streaming.ingest import ingest_report
from furrow.streaming.transport import publish_and_consume
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.fleets import at, document, make_listing, write_delivery


def test_list_describes_every_job_and_service(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in [*all_jobs(), *SERVICES])


def test_run_passes_parameters_and_writes_result(spark, awkward_data, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "frost_episodes",
            "--data",
            awkward_data,
            "--out",
            output_dir,
            "--set",
            "max_pause=20min",
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        frost_episodes(spark, awkward_data, max_pause=20 * MINUTE),
    )


def test_backfill_is_idempotent(spark, awkward_data, tmp_path):
    job_args = ["--set", "date=2025-04-11", "--set", f"base={tmp_path}"]
    main(["run", "backfill_stored_day", "--data", awkward_data, *job_args])
    assert_matches_sql(
        backfill_stored_day(spark, awkward_data, base=str(tmp_path)),
        backfill_stored_day,
        awkward_data,
    )


def test_published_readings_are_ingested(spark, awkward_data, tmp_path):
    base_dir = str(tmp_path / "base")
    path_args = [
        "--data",
        awkward_data,
        "--topics",
        str(tmp_path / "topics"),
        "--base",
        base_dir,
    ]
    main(["publish", *path_args])
    main(["stream", "ingest", *path_args])
    expected_df = publish_and_consume(spark, awkward_data).groupBy("topic").count()
    assert_same_rows(
        ingest_report(spark, base_dir).select("topic", "accepted"), expected_df
    )


def test_monitor_requires_only_topic_and_registry_file(spark, tmp_path, capsys):
    (tmp_path / "farm.json").write_text(document({1: [make_listing(2)]}))
    messages = [(f"sensor{n},20.5,60,x", at("10:00")) for n in (2, 3)]
    write_delivery(f"{tmp_path}/temperature_humidity/batch_no=0", 0, messages)
    main(
        f"stream monitor --sensors 2 --topics {tmp_path} --registry {tmp_path}/farm.json --base {tmp_path}".split()
    )
    stdout = capsys.readouterr().out
    assert (
        "Sensor2" in stdout.partition("hourly means")[2]
        and "unknown sensors so far: 1" in stdout
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("run frost --data d", "no job 'frost'"),
        ("run frost_episodes --data d --set pause=1", "it takes: max_pause"),
        (
            "stream ingest --data d --base b --starting latest",
            "needs --kafka or --topics",
        ),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
