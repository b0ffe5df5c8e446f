"""The command line: ``python -m recohort <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from recohort.insights.absence import export_dormant_payers
from recohort.jobs import builds, rewrites, slices
from recohort.jobs.intake import load_feeds
from recohort.jobs.layouts import clustered_layout
from recohort.jobs.refresh import Refresh
from recohort.plans.coverage import planned_slices
from recohort.plans.dataset import Dataset
from recohort.queries import all_queries
from recohort.session import build_session
from recohort.settings import DEFAULTS, DayRange, Settings, today
from recohort.sources.inputs import FEEDS
from recohort.sources.registry import UnknownApp
from recohort.sources.schemas import INPUT_SCHEMAS, SchemaMismatch
from recohort.sources.table import Table
from recohort.streaming import activity, feeds, purchases

_BUILDS = {
    "lost": builds.build_lost_reinstalls,
    "timeline": builds.build_timeline,
    "report": builds.publish_report,
}
_STREAMS = {
    "feed-ingest": feeds.FeedIngest,
    "normal-reinstalls": feeds.NormalReinstalls,
    "daily-returns": feeds.DailyReturns,
    "return-timeline": feeds.ReturnTimeline,
    "latest-activity": activity.LatestActivity,
    "install-revenue": purchases.InstallRevenue,
    "return-purchases": purchases.ReturnPurchases,
    "spending-spells": purchases.SpendingSpells,
}


def _spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _settings(args: argparse.Namespace) -> Settings:
    names = [field.name for field in fields(Settings)]
    return Settings(**{name: getattr(args, name) for name in names if name in args})


def _create_dataset(args: argparse.Namespace) -> Dataset:
    return Dataset(_spark(args), args.input, _settings(args))


def _create_table(args: argparse.Namespace) -> Table:
    return Table(_spark(args), args.table, args.publish_as)


def _report_unused_folders(table: Table) -> None:
    """Name the folders of earlier runs, which this run may not remove."""
    for folder in table.unused_folders():
        print(f"Unused: {folder}")


def refresh(args: argparse.Namespace) -> None:
    """Run all jobs from the raw tables to the report, resuming after the last finished stage."""
    job = Refresh(
        _spark(args),
        args.input,
        args.output,
        _settings(args),
        args.label,
        args.database,
    )
    job.run()
    job.summary().show(truncate=False)
    for table in job.tables.values():
        _report_unused_folders(table)


def backfill(args: argparse.Namespace) -> None:
    """Load the normal reinstalls of the apps and backfill days into a table."""
    scope = args.apps, args.backfill_days
    slices.backfill(
        _create_dataset(args), _create_table(args), *scope, args.mode, args.projects
    )


def repair(args: argparse.Namespace) -> None:
    """Find the empty slices of a table of normal reinstalls, and load them."""
    data = _create_dataset(args)
    planned = (
        planned_slices(data.spark, args.apps, args.backfill_days)
        if args.planned
        else None
    )
    missing = slices.repair_missing_slices(data, _create_table(args), planned)
    print(f"Reloaded {missing.count()} empty slices")


def copy(args: argparse.Namespace) -> None:
    """Store a copy of an input table, which can then be rewritten or compacted in place."""
    inputs = _create_dataset(args).inputs
    table = _create_table(args)
    inputs.check(args.name)
    table.overwrite(inputs.table(args.name))
    table.free_replaced()


def intervals(args: argparse.Namespace) -> None:
    """Rewrite a table of return records in place, giving each one its switch_date."""
    rewrites.add_switch_dates(_create_table(args), args.run_date, args.dedupe_first)


def compact(args: argparse.Namespace) -> None:
    """Rewrite a table into few files, clustered by an id and sorted by app and id."""
    rewrites.compact_table(_create_table(args), clustered_layout(args.key))


def build(args: argparse.Namespace) -> None:
    """Rebuild the lost reinstalls, the timeline or the report, from raw or stored tables."""
    paths = args.normal, args.lost, args.timeline
    data = builds.with_stored_results(
        _create_dataset(args), *[path and Table(_spark(args), path) for path in paths]
    )
    _BUILDS[args.result](data, _create_table(args))


def publish(args: argparse.Namespace) -> None:
    """Publish the run date's timeline and report under two lasting catalog names."""
    names = args.timeline_name, args.report_name
    builds.publish_daily(_create_dataset(args), args.output, *names, args.run_date)


def intake(args: argparse.Namespace) -> None:
    """Store the raw feeds typed and split by month, and their bad rows in a quarantine."""
    data = _create_dataset(args)
    data.inputs.check(*FEEDS.values())
    load_feeds(
        data.feed_rows, _create_table(args), Table(_spark(args), args.quarantine)
    )


def audience(args: argparse.Namespace) -> None:
    """Store the past payers who are away on the run date, split by app."""
    export_dormant_payers(_create_dataset(args), _create_table(args))


def stream(args: argparse.Namespace) -> None:
    """Keep a table current as input files arrive."""
    job = _STREAMS[args.job](_create_dataset(args), args.output, args.files_per_batch)
    job.start(args.every).awaitTermination()


def query(args: argparse.Namespace) -> None:
    """Run a query by name, and show or store its result."""
    result = all_queries()[args.name](_spark(args), args.input, _settings(args))
    if args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show()


def queries(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, function in all_queries().items():
        print(f"{name:28}{function.__doc__}")


def show(args: argparse.Namespace) -> None:
    """Show a stored table, and the folders in it that are no longer used."""
    _create_table(args).read().show()


def export(args: argparse.Namespace) -> None:
    """Write a stored table to a new folder of plain Parquet, for a dashboard or another tool."""
    _create_table(args).read().write.parquet(args.parquet)


def _day(text: str) -> date:
    return today() if text == "today" else date.fromisoformat(text)


def _days(text: str) -> DayRange:
    first, _, last = text.partition(":")
    return DayRange(_day(first), _day(last or first))


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--apps", type=lambda text: tuple(text.split(",")), default=DEFAULTS.apps
    )
    for field in fields(Settings):
        if isinstance(field.default, DayRange):
            flag = f"--{field.name.replace('_', '-')}"
            group.add_argument(
                flag, type=_days, default=field.default, metavar="FIRST:LAST"
            )
    group.add_argument(
        "--run-date", type=_day, default="today", help="by default, today (UTC)"
    )
    group.add_argument("--min-days-away", type=int, default=DEFAULTS.min_days_away)
    group.add_argument(
        "--dedupe-first", action="store_true", help="leave no gaps between episodes"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "recohort", description="Reinstall attribution on Spark."
    )
    parser.add_argument("--master", help="the Spark master, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, settings: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path, required=True, metavar="FOLDER")
        if "--table" in paths:
            sub.add_argument(
                "--publish-as", metavar="NAME", help="a catalog name for the table"
            )
        if settings:
            _add_settings_arguments(sub)
        return sub

    sub = command(refresh, "--input", "--output")
    sub.add_argument(
        "--label", default="", help="a new label starts over instead of resuming"
    )
    sub.add_argument(
        "--database", help="also publish the tables in this catalog database"
    )
    sub = command(backfill, "--input", "--table")
    sub.add_argument(
        "--mode", type=slices.WriteMode, choices=slices.WriteMode, default="replace"
    )
    sub.add_argument(
        "--projects", metavar="FOLDER", help="one snapshot table per project_id"
    )
    sub = command(repair, "--input", "--table")
    sub.add_argument(
        "--planned", action="store_true", help="expect every app and backfill day"
    )
    sub = command(copy, "--input", "--table", settings=False)
    sub.add_argument("name", choices=INPUT_SCHEMAS, metavar="name")
    command(intervals, "--table")
    sub = command(compact, "--table", settings=False)
    sub.add_argument("--key", default="user_id", help="the id column")
    sub = command(build, "--input", "--table")
    sub.add_argument("result", choices=_BUILDS)
    for stored in ("--normal", "--lost", "--timeline"):
        sub.add_argument(stored, metavar="FOLDER", help="a stored table to build on")
    sub = command(publish, "--input", "--output")
    sub.add_argument("--timeline-name", default="return_timeline")
    sub.add_argument("--report-name", default="cohort_report")
    command(intake, "--input", "--table", "--quarantine", settings=False)
    command(audience, "--input", "--table")
    sub = command(stream, "--input", "--output")
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument(
        "--every", help="such as '5 minutes'; by default, stop when caught up"
    )
    sub.add_argument("--files-per-batch", type=int)
    sub = command(query, "--input")
    sub.add_argument("name", choices=all_queries(), metavar="name")
    sub.add_argument(
        "--parquet", metavar="FOLDER", help="a new folder to write the result to"
    )
    command(queries, settings=False)
    command(show, "--table", settings=False)
    command(export, "--table", "--parquet", settings=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("recohort").setLevel(logging.INFO)
    args = build_parser().parse_args(arguments)
    try:
        args.run(args)
        if "table" in args:
            _report_unused_folders(_create_table(args))
    except (FileNotFoundError, SchemaMismatch, UnknownApp) as error:
        raise SystemExit(f"recohort: {error}") from error
