"""Run each streaming job on the available input files, writing to a new scratch location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recohort.functions.money import returns_doubles
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings
from recohort.sources.scratch import scratch_path
from recohort.streaming import activity, feeds, purchases
from recohort.streaming.job import StreamJob


def _run_stream_job(job_class: type[StreamJob], data: Dataset) -> DataFrame:
    return job_class(data, scratch_path(data.spark, job_class.__name__)).catch_up()


def stream_feed_ingest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the three feeds into one deduplicated event table, quarantining invalid rows."""
    return _run_stream_job(feeds.FeedIngest, Dataset(spark, folder, settings))


def stream_normal_reinstalls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update normal reinstalls as feed rows arrive, instead of loading daily slices."""
    return _run_stream_job(feeds.NormalReinstalls, Dataset(spark, folder, settings))


def stream_daily_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily counts of reinstall events and returning users per app and channel."""
    return _run_stream_job(feeds.DailyReturns, Dataset(spark, folder, settings))


def stream_return_timeline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Close and split the timeline's episodes as hidden reinstalls and re-engagements arrive."""
    return _run_stream_job(feeds.ReturnTimeline, Dataset(spark, folder, settings))


def stream_latest_activity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert incoming activity snapshots into a table of each user's current state."""
    return _run_stream_job(activity.LatestActivity, Dataset(spark, folder, settings))


@returns_doubles
def stream_install_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each install cohort's payer counts and revenue by horizon as purchases arrive."""
    return _run_stream_job(purchases.InstallRevenue, Dataset(spark, folder, settings))


def stream_return_purchases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join paid reinstalls to their first-week purchases, regardless of arrival order."""
    return _run_stream_job(purchases.ReturnPurchases, Dataset(spark, folder, settings))


@returns_doubles
def stream_spending_spells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each player's purchases into spells to identify payers who lapse and return."""
    return _run_stream_job(purchases.SpendingSpells, Dataset(spark, folder, settings))
