"""CLI for running jobs on stored tables, or running the live application and its dashboard."""

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from tillstream import schemas
from tillstream.operators.dashboard import POLL_SECONDS, RECENT_UPDATES
from tillstream.plans.catalog import AREAS, get_all_jobs, get_area_jobs
from tillstream.session import build_session
from tillstream.sinks.routing import print_rows
from tillstream.sinks.tables import VersionedTable
from tillstream.streaming.live import Deployment, Settings
from tillstream.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    ProgressLogger,
)

# Maps job parameter names to the ``run`` flags that only some jobs support.
_JOB_OPTIONS = {
    "output_dir": "--output",
    "trigger": "--follow",
    "start": "--start",
    "console": "--console",
    "settings": "--settings",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Retail sales analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    subparsers.add_parser("schemas", help="print the declared schemas").set_defaults(
        command=_print_schemas
    )

    describe = subparsers.add_parser("describe", help="say what a job does and why")
    describe.add_argument("job", choices=get_all_jobs(), metavar="job")
    describe.set_defaults(command=_describe_job)

    run = subparsers.add_parser("run", help="run one job on stored tables")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder that holds the input tables")
    run.add_argument(
        "--result", help="also store the job's result as a table in this folder"
    )
    run.add_argument("--show", type=int, default=20, help="rows to print (default: 20)")
    run.add_argument(
        "--output", dest="output_dir", help="keep the job's tables and checkpoints"
    )
    run.add_argument(
        "--follow",
        dest="trigger",
        action="store_const",
        const=LIVE_TRIGGER,
        help="keep a stream running",
    )
    run.add_argument(
        "--start",
        type=_parse_timestamp,
        help="when to join the topic (ISO 8601, default UTC)",
    )
    run.add_argument(
        "--console", action="store_true", help="print every batch of totals"
    )
    run.add_argument(
        "--settings", type=_settings, help="JSON file of connection settings"
    )
    run.set_defaults(command=_run_job)

    live = subparsers.add_parser("live", help="run the application on a broker")
    live.set_defaults(command=_run_live)

    dashboard = subparsers.add_parser(
        "dashboard", help="print the live application's dashboard"
    )
    dashboard.add_argument(
        "--watch", action="store_true", help=f"poll every {POLL_SECONDS} s"
    )
    dashboard.add_argument(
        "--summed",
        action="store_true",
        help=f"add up the {RECENT_UPDATES} newest updates instead",
    )
    dashboard.set_defaults(command=_show_dashboard)

    capture = subparsers.add_parser(
        "capture", help="copy the live topic to an input table"
    )
    capture.set_defaults(command=_capture)

    export = subparsers.add_parser(
        "export", help="copy the live stores to new input tables"
    )
    export.set_defaults(command=_export)

    for subparser in (live, dashboard, capture, export):
        subparser.add_argument(
            "settings", type=_settings, help="JSON file of connection settings"
        )
    for subparser in (capture, export):
        subparser.add_argument(
            "--data", required=True, help="folder for the input tables"
        )
    for subparser in (live, capture):
        subparser.add_argument(
            "--catch-up", action="store_true", help="stop when all is consumed"
        )
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _settings(path: str) -> Settings:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:<34}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    flags = [
        "--result",
        *(flag for name, flag in _JOB_OPTIONS.items() if name in parameters),
    ]
    print(f"{inspect.getdoc(job)}\n\nOptions: {', '.join(flags)}")


def _print_schemas(_: argparse.Namespace) -> None:
    stage_schemas = {
        "Message": schemas.ENVELOPE_SCHEMA,
        "Payload": schemas.PAYLOAD_SCHEMA,
        "Raw archive": schemas.RAW_SCHEMA,
        "Detail table": schemas.DETAIL_SCHEMA,
    }
    for name, schema in stage_schemas.items():
        print(f"{name}\n{schema.treeString()}")


def _run_job(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_kwargs = {
        name: getattr(options, name) for name in _JOB_OPTIONS if getattr(options, name)
    }
    parameters = inspect.signature(job).parameters
    if unsupported := job_kwargs.keys() - parameters.keys():
        flags = ", ".join(sorted(_JOB_OPTIONS[name] for name in unsupported))
        raise SystemExit(f"{options.job} does not take {flags}")
    if options.trigger and "output_dir" in parameters and not options.output_dir:
        raise SystemExit(
            "--follow needs --output, or nobody could find what the stream writes"
        )
    if options.output_dir:
        job_kwargs["output_dir"] = f"{options.output_dir}/{options.job}"

    spark = build_session()
    if options.trigger:
        spark.streams.addListener(ProgressLogger())
    result_df = job(spark, options.data, **job_kwargs)
    if options.result:
        table = VersionedTable(spark, options.result, result_df.schema)
        table.replace(result_df)
        result_df = table.read()
        print(f"Result stored in {table.location()}")
    result_df.show(options.show, truncate=False)


def _run_live(options: argparse.Namespace) -> None:
    spark = build_session()
    spark.streams.addListener(ProgressLogger())
    Deployment(spark, options.settings).app().run(
        AVAILABLE_NOW_TRIGGER if options.catch_up else LIVE_TRIGGER
    )


def _capture(options: argparse.Namespace) -> None:
    deployment = Deployment(build_session(), options.settings)
    deployment.capture(
        options.data, AVAILABLE_NOW_TRIGGER if options.catch_up else LIVE_TRIGGER
    ).awaitTermination()


def _export(options: argparse.Namespace) -> None:
    Deployment(build_session(), options.settings).export(options.data)


def _show_dashboard(options: argparse.Namespace) -> None:
    deployment = Deployment(build_session(), options.settings)
    while True:
        views = deployment.dashboard(options.summed)
        print(f"Sales as of {views.refreshed_at} UTC")
        print_rows(views.year_series)
        print_rows(views.country_table)
        if not options.watch:
            return
        sys.stdout.flush()
        time.sleep(POLL_SECONDS)
