"""Entry points that run each job on an input directory and write to a new scratch location.

Each function reads back and returns the job's output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recohort.audits.report import published_totals
from recohort.jobs import builds, intake, rewrites, slices
from recohort.jobs.refresh import Refresh
from recohort.operators.joins import union_by_name
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings
from recohort.sources.catalog import temporary_name
from recohort.sources.inputs import UPSTREAM_RETURNS
from recohort.sources.scratch import scratch_path, stage
from recohort.sources.table import Table


def normal_reinstalls(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill each user's first return per app and day, with that day's last activity."""
    table = Table.in_scratch(spark, "normal_reinstalls")
    slices.backfill(
        Dataset(spark, input_dir, settings),
        table,
        settings.apps,
        settings.backfill_days,
    )
    return table.read()


def _with_switch_dates(records: DataFrame, settings: Settings) -> DataFrame:
    table = Table.in_scratch(records.sparkSession, "intervals")
    table.overwrite(records)
    rewrites.add_switch_dates(table, settings.run_date, settings.dedupe_first)
    return table.read()


def reinstall_intervals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite the stored normal reinstalls in place, adding the time of the next reinstall."""
    return _with_switch_dates(Dataset(spark, input_dir, settings).normal, settings)


def reengagement_intervals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite a stored copy of the direct re-engagements, giving each the time of the next one."""
    data = Dataset(spark, input_dir, settings)
    return _with_switch_dates(data.inputs.table("reengagements_direct"), settings)


def lost_reinstalls(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the returns of linked users who have no install record and no normal reinstall."""
    table = Table.in_scratch(spark, "lost_reinstalls")
    builds.build_lost_reinstalls(Dataset(spark, input_dir, settings), table)
    return table.read()


def return_timeline(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the timeline of all return types: one episode per app, user and day."""
    table = Table.in_scratch(spark, "return_timeline")
    builds.build_timeline(Dataset(spark, input_dir, settings), table)
    return table.read()


def cohort_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the monthly report of installs, payers and revenue for installs and returns."""
    table = Table.in_scratch(spark, "cohort_report")
    builds.publish_report(Dataset(spark, input_dir, settings), table)
    return builds.read_report(table)


def full_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all jobs from the raw tables to the report, and summarize the five output tables."""
    refresh = Refresh(spark, input_dir, scratch_path(spark, "refresh"), settings)
    refresh.run()
    return refresh.summary()


def load_feed_partitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load typed feeds by month, quarantine invalid rows, and summarize the ``lost_days`` months."""
    target = Table.in_scratch(spark, "feeds")
    quarantine = Table.in_scratch(spark, "quarantine")
    intake.load_feeds(Dataset(spark, input_dir, settings).feed_rows, target, quarantine)
    return intake.feed_load_summary(target, quarantine, settings.lost_days)


def load_typed_returns(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the upstream returns into a table with length limits, and quarantine oversized rows."""
    data = Dataset(spark, input_dir, settings)
    sources = {name: data.inputs.as_delivered(name) for name in UPSTREAM_RETURNS}
    quarantine = Table.in_scratch(spark, "quarantine")
    with temporary_name(spark, "typed_returns") as target:
        intake.load_typed_returns(
            sources, target, scratch_path(spark, "typed_returns"), quarantine
        )
        return union_by_name([spark.table(target), quarantine.read()])


def publish_daily_tables(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the timeline and report on two consecutive days, and return catalog totals for each."""
    data = Dataset(spark, input_dir, settings)
    output_dir = scratch_path(spark, "daily")
    summaries = []
    with temporary_name(spark, "timeline") as timeline, temporary_name(
        spark, "report"
    ) as report:
        for day in (settings.run_date, settings.run_date + timedelta(days=1)):
            builds.publish_daily(data, output_dir, timeline, report, day)
            totals = published_totals(spark.table(timeline), spark.table(report), day)
            summaries.append(stage(totals, "reading"))
    return union_by_name(summaries)
