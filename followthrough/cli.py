"""The command line: list the queries, run one, or start a streaming job on a folder."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from itertools import cycle
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from followthrough.plans.catalog import discover_queries
from followthrough.session import build_session
from followthrough.sources.store import Store
from followthrough.sources.tables import Tables
from followthrough.streaming import (
    absence,
    after_connect,
    compliance,
    event_log,
    file_ingest,
    health,
    live_ledger,
    repeats,
    retry_loops,
)
from followthrough.streaming.replay import read_inbox

STREAMING_JOBS = {
    "file_ingest": file_ingest.start_file_ingest,
    "event_log": event_log.start_event_log,
    "live_ledger": live_ledger.start_live_ledger,
    "missed_touch_alerts": absence.start_missed_touch_alerts,
    "deadline_alerts": absence.start_deadline_alerts,
    "compliance_alerts": compliance.start_compliance_alerts,
    "repeat_person_alerts": repeats.start_repeat_person_alerts,
    "hourly_health": health.start_hourly_health,
    "retry_loop_alerts": retry_loops.start_retry_loop_alerts,
    "after_connect_alerts": after_connect.start_after_connect_alerts,
}

# Maps streaming job parameter names to the stored tables passed to them.
_STORED_TABLES = {
    "stored_leads": "leads",
    "stored_attempts": "attempts",
    "zip_timezones": "zip_timezones",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="followthrough", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query and what it answers")

    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("name", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output-dir", help="folder in which a publishing query keeps its tables"
    )
    run_parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job on the files that arrive in a folder"
    )
    stream_parser.add_argument(
        "name", choices=STREAMING_JOBS, metavar="JOB", help=", ".join(STREAMING_JOBS)
    )
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with Parquet files of events, or CSV files to ingest",
    )
    stream_parser.add_argument(
        "--output-dir", required=True, help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--data",
        help="folder with the stored tables, for the jobs that match against them",
    )

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a keyword argument, as text or JSON",
        )
    return parser


def _convert(value: Any, annotation: Any) -> Any:
    """Convert a JSON value to the annotated type. A scalar is accepted in place of a one-element list."""
    if value is None:
        return None
    if isinstance(annotation, UnionType):
        return _convert(value, get_args(annotation)[0])
    if dataclasses.is_dataclass(annotation):
        field_types = {
            field.name: field.type for field in dataclasses.fields(annotation)
        }
        return annotation(
            **{
                name: _convert(item, field_types.get(name))
                for name, item in dict(value).items()
            }
        )
    if get_origin(annotation) in (tuple, Sequence, Collection):
        item_types = cycle(
            type_arg for type_arg in get_args(annotation) if type_arg is not Ellipsis
        )
        return tuple(
            map(_convert, value if isinstance(value, list) else [value], item_types)
        )
    if get_origin(annotation) is Mapping:
        return {
            name: _convert(item, get_args(annotation)[1])
            for name, item in dict(value).items()
        }
    if annotation in (datetime, date):
        return annotation.fromisoformat(value)
    return annotation(value) if annotation in (str, int, float) else value


def parse_settings(function: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse assignments such as `k=5` or `policy={"sla_minutes": 30}` into keyword arguments for `function`."""
    parameters = inspect.signature(function).parameters
    optional = [
        name
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    ]
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in optional:
            raise ValueError(
                f"{function.__name__} has no setting {name!r}; it has: {', '.join(optional) or 'none'}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            if raw_value.startswith(("{", "[")):
                raise
            value = raw_value
        settings[name] = _convert(value, parameters[name].annotation)
    return settings


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(50, truncate=60)


def _run_streaming_job(
    spark: SparkSession,
    start_job: Callable,
    args: argparse.Namespace,
    settings: dict[str, Any],
) -> None:
    read_stream = (
        file_ingest.watch_csv_folder
        if start_job is file_ingest.start_file_ingest
        else read_inbox
    )
    for parameter, table in _STORED_TABLES.items():
        if parameter in inspect.signature(start_job).parameters:
            settings[parameter] = getattr(Tables(spark, args.data), table)
    start_job(
        read_stream(spark, args.inbox), Store(spark, args.output_dir), **settings
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{query.__doc__.splitlines()[0]}"
                for name, query in discover_queries().items()
            )
        )
        return

    is_query = args.command == "run"
    function = (discover_queries() if is_query else STREAMING_JOBS)[args.name]
    if _STORED_TABLES.keys() & inspect.signature(function).parameters and not args.data:
        parser.error(f"{args.name} needs --data")
    if is_query and args.output_dir:
        args.set.append(f"output_dir={json.dumps(args.output_dir)}")
    try:
        settings = parse_settings(function, args.set)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    spark = build_session()
    if is_query:
        _write_or_show(function(spark, args.data, **settings), args.save)
    else:
        _run_streaming_job(spark, function, args, settings)
