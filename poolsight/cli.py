"""Run any of the library's queries or jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from poolsight.jobs import (
    by_day,
    full_run,
    gate,
    incremental,
    loading,
    planning,
    reports,
    uploads,
)
from poolsight.plans import (
    capacity,
    demand,
    estimates,
    models,
    outliers,
    quality,
    requests,
    titles,
    trends,
)
from poolsight.session import build_session
from poolsight.settings import DEFAULTS, Feed, Period, Settings
from poolsight.sources.store import Store
from poolsight.streaming import (
    closed_days,
    dashboard,
    device_keys,
    intraday,
    live_requests,
)

_JOBS = (loading, reports, full_run, uploads, gate, incremental, by_day, planning)
_QUERIES = (
    quality,
    demand,
    requests,
    trends,
    outliers,
    titles,
    capacity,
    models,
    estimates,
)
_STREAMS = (dashboard, closed_days, intraday, device_keys, live_requests)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job, query and streaming functions that take `(spark, data_dir, ...)`."""
    return {
        name: function
        for module in (*_JOBS, *_QUERIES, *_STREAMS)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    parse_date = date.fromisoformat
    study, history = DEFAULTS.study, DEFAULTS.history
    sizing, feed = DEFAULTS.sizing, DEFAULTS.feed
    add("data_dir", help="folder with the input tables")
    add("--master", help="Spark master, if not set by spark-submit")
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add("--show", type=int, default=60, help="rows of the result to show")
    add("--namespace", help="where a job stores its tables; use the same one to resume")
    add("--store", help="folder of the namespace, if not under spark.checkpoint.dir")
    add(
        "--start",
        type=parse_date,
        default=study.start,
        help="first day of the study window",
    )
    add(
        "--end", type=parse_date, default=study.end, help="last day of the study window"
    )
    add(
        "--history-start",
        type=parse_date,
        default=history.start,
        help="first day of the history",
    )
    add(
        "--history-end",
        type=parse_date,
        default=history.end,
        help="last day of the history",
    )
    add(
        "--cutoff",
        type=parse_date,
        default=DEFAULTS.cutoff,
        help="first day of the later period",
    )
    add(
        "--deliveries",
        type=parse_date,
        nargs="*",
        default=DEFAULTS.deliveries,
        help="days ending a run",
    )
    add(
        "--services",
        type=int,
        nargs="+",
        default=DEFAULTS.rules.service_ids,
        help="entitling ids",
    )
    add(
        "--idle-days",
        type=int,
        default=DEFAULTS.rules.idle_days,
        help="idleness ending a lease",
    )
    add(
        "--buckets",
        type=int,
        default=DEFAULTS.buckets,
        help="parts of a job's stored state",
    )
    add("--held", type=int, default=sizing.held, help="keys currently held")
    add("--quota", type=int, default=sizing.quota, help="keys that may be held")
    add(
        "--buffer",
        type=float,
        default=sizing.buffer,
        help="share added to the upper sigma fence",
    )
    add(
        "--interval",
        help="keep a stream running, looking for files this often, e.g. '1 minute'",
    )
    add("--max-files", type=int, help="most files per log in one micro-batch")
    add(
        "--late-days",
        type=int,
        default=feed.late_days,
        help="lateness allowed in final counts",
    )
    return parser


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="poolsight", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    common_parser = _build_common_parser()
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subcommands.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            parents=[common_parser],
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
    return parser.parse_args(argv)


def settings_from_args(args: argparse.Namespace) -> Settings:
    """Build settings by overriding the defaults with the command-line arguments."""
    return Settings(
        study=Period(args.start, args.end),
        history=Period(args.history_start, args.history_end),
        cutoff=args.cutoff,
        deliveries=tuple(args.deliveries),
        buckets=args.buckets,
        rules=replace(
            DEFAULTS.rules, service_ids=tuple(args.services), idle_days=args.idle_days
        ),
        sizing=replace(
            DEFAULTS.sizing, held=args.held, quota=args.quota, buffer=args.buffer
        ),
        feed=Feed(args.interval, args.max_files, args.late_days),
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the command, and show or write its result."""
    function = discover_commands()[args.command]
    accepts_store = "store" in inspect.signature(function).parameters
    kwargs = (
        {"store": Store(spark, args.namespace, args.store)} if accepts_store else {}
    )
    result = function(spark, args.data_dir, settings_from_args(args), **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("poolsight").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
