"""Validate, store, watch and analyse farm sensor telemetry with Spark."""

import argparse
import ast
import inspect
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from furrow.catalog import all_jobs
from furrow.functions.clock import DAY, HOUR, MINUTE, SECOND
from furrow.limits import MAX_BATCH_BYTES
from furrow.plans.exchange import import_registry
from furrow.services import SERVICES, Deployment, run_services
from furrow.session import build_session
from furrow.sources.console import preview
from furrow.sources.files import table_path
from furrow.sources.tables import (
    generate_known_sensors,
    read_known_sensors,
    read_outgoing,
    registry_path,
)
from furrow.sources.topics import (
    EARLIEST,
    LATEST,
    Archive,
    FileBroker,
    KafkaBroker,
    Source,
)
from furrow.streaming.feeds import Feed
from furrow.streaming.ingest import PARQUET, TABLE_FORMATS, StorageLayout, ingest_report
from furrow.streaming.sinks import Trigger
from furrow.streaming.transport import publish

_DURATION_UNITS = {"s": SECOND, "min": MINUTE, "h": HOUR, "d": DAY}
_OUTPUT_MODES = ("complete", "update", "append")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_summaries("Jobs, for 'run'", dict(sorted(all_jobs().items())))
        _print_summaries("Services, for 'stream'", SERVICES)
        return
    if options.command == "run":
        _validate_job_options(parser, options)
    if (
        options.command == "stream"
        and options.starting == LATEST
        and not (options.kafka or options.topics)
    ):
        parser.error("--starting latest needs --kafka or --topics")
    options.action(
        SparkSession.getActiveSession() or build_session(options.local_cores), options
    )


def _print_summaries(title: str, functions: Mapping[str, Callable]) -> None:
    print(f"{title}:")
    for name, function in functions.items():
        print(f"  {name}: {inspect.getdoc(function).splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_jobs()[options.job](spark, options.data, **dict(options.set))
    if options.out:
        result_df.write.parquet(options.out)
    else:
        preview(options.job, result_df)


def _run_streaming_services(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.batch_bytes:
        spark.conf.set(MAX_BATCH_BYTES.key, options.batch_bytes)
    known_sensors = (
        generate_known_sensors(spark, options.sensors)
        if options.sensors
        else read_known_sensors(spark, options.data)
    )
    deployment = Deployment(
        Feed(
            _create_source(spark, options),
            known_sensors,
            options.starting,
            table_path(options.base, "bookmarks"),
        ),
        options.data,
        options.registry or registry_path(options.data),
        options.base,
        Trigger(options.every),
        StorageLayout(options.format, options.merge_by_date),
        options.from_history,
        options.output_mode,
    )
    run_services(options.services, deployment)
    if "ingest" in options.services:
        preview("Stored so far", ingest_report(spark, options.base, deployment.layout))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    failure_counts = publish(
        read_outgoing(spark, options.data), _create_source(spark, options), options.base
    )
    print(f"Readings that could not be published: {sum(failure_counts.values())}")


def _import_registry(spark: SparkSession, options: argparse.Namespace) -> None:
    preview("Imported listings", import_registry(spark, options.folder, options.base))


def _create_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.kafka:
        return KafkaBroker(spark, options.kafka, dict(options.kafka_option))
    return (
        FileBroker(spark, options.topics)
        if options.topics
        else Archive(spark, options.data)
    )


def _validate_job_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    job = all_jobs().get(options.job)
    if job is None:
        parser.error(f"there is no job {options.job!r}; the command 'list' shows them")
    valid_params = list(inspect.signature(job).parameters)[2:]
    for name, _ in options.set:
        if name not in valid_params:
            parser.error(
                f"{options.job} has no parameter {name!r}; it takes: {', '.join(valid_params) or 'none'}"
            )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_job_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``. Durations like ``90min`` become microseconds; other values are Python literals or strings."""
    name, value = _parse_assignment(text)
    if duration := re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", value):
        return name, int(duration[1]) * _DURATION_UNITS[duration[2]]
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="furrow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and the streaming services")
    repeatable_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=action)
        command_parser.add_argument(
            "--data",
            default=".",
            metavar="FOLDER",
            help="the folder with the input tables",
        )
        command_parser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on this machine with N cores",
        )
        return command_parser

    run_parser = add_command(
        "run", _run_job, "run one job over the tables of a data folder"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="write the result here as Parquet instead of previewing it",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_job_parameter,
        **repeatable_kwargs,
        help="set a parameter, such as zones=5 or max_pause=90min",
    )

    stream_parser = add_command(
        "stream",
        _run_streaming_services,
        "run streaming services side by side, resuming from their checkpoints",
    )
    stream_parser.add_argument(
        "services",
        nargs="+",
        choices=SERVICES,
        metavar="SERVICE",
        help=", ".join(SERVICES),
    )
    stream_parser.add_argument(
        "--registry",
        metavar="PATH",
        help="registry JSON files (default: the data folder's table)",
    )
    stream_parser.add_argument(
        "--sensors",
        type=int,
        metavar="N",
        help="know sensor1 to sensorN, instead of the table's ids",
    )
    stream_parser.add_argument(
        "--starting",
        choices=(EARLIEST, LATEST),
        default=EARLIEST,
        help="where a first run begins",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '10 seconds' or so",
    )
    stream_parser.add_argument(
        "--format",
        choices=TABLE_FORMATS,
        default=PARQUET,
        help="of the raw and merge tables",
    )
    stream_parser.add_argument(
        "--merge-by-date",
        action="store_true",
        help="lay the merge tables out by date, not by hour",
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        metavar="N",
        help="take at most about N bytes of files per batch",
    )
    stream_parser.add_argument(
        "--output-mode",
        choices=_OUTPUT_MODES,
        default="complete",
        help="of the console view",
    )
    stream_parser.add_argument(
        "--from-history",
        action="store_true",
        help="start new merge tables from the stored history",
    )

    publish_parser = add_command(
        "publish", _publish, "publish the data folder's outgoing readings"
    )

    import_parser = add_command(
        "import-registry",
        _import_registry,
        "store the listings of a folder of registry files",
    )
    import_parser.add_argument("folder")
    import_parser.add_argument(
        "--base",
        required=True,
        metavar="FOLDER",
        help="where the listings and the report are kept",
    )

    for subparser in (stream_parser, publish_parser):
        subparser.add_argument(
            "--base",
            required=True,
            metavar="FOLDER",
            help="where tables and checkpoints are kept",
        )
        transport_group = subparser.add_mutually_exclusive_group(
            required=subparser is publish_parser
        )
        transport_group.add_argument(
            "--kafka", metavar="HOST:PORT", help="use these Kafka brokers"
        )
        transport_group.add_argument(
            "--topics", metavar="FOLDER", help="use the file topics in this folder"
        )
        subparser.add_argument(
            "--kafka-option",
            type=_parse_assignment,
            **repeatable_kwargs,
            help="pass an option to the connector",
        )
    return parser
