"""Audit queries that run against an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.audits import feeds, loads, records, report, revenue
from recohort.functions.money import returns_doubles
from recohort.plans.dataset import Dataset
from recohort.session import run_concurrently
from recohort.settings import DEFAULTS, DayRange, Settings


def resolve_app_codes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the title, platform, project and lookup status for each app code in the feeds."""
    dataset = Dataset(spark, input_dir, settings)
    return feeds.app_code_status(dataset.feed_rows, dataset.registry)


def feed_quality_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count duplicate, invalid, late and wrong-month rows per feed and month."""
    dataset = Dataset(spark, input_dir, settings)
    return feeds.feed_quality(dataset.feed_rows, dataset.registry)


def feed_claim_overlap(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count same-day attribution conflicts per app, winning channel and competing channel."""
    return feeds.claim_overlap(Dataset(spark, input_dir, settings).events)


def return_funnel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count normal, lost, unclassified and reported feed returns per app and month."""
    dataset = Dataset(spark, input_dir, settings)
    return feeds.return_funnel(
        dataset.events,
        dataset.feed_returns,
        dataset.eligible_returns,
        settings.apps,
        settings.lost_days,
    )


def slice_grid_status(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the load status of each planned (app, day) slice, with the reason if it is empty."""
    dataset = Dataset(spark, input_dir, settings)
    return loads.slice_status(
        dataset.events,
        dataset.snapshots,
        dataset.normal,
        settings.apps,
        settings.backfill_days,
    )


def snapshot_health(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check for missing, partial or conflicting snapshots, which drop or duplicate returns."""
    date_range = DayRange(settings.first_snapshot_day, settings.run_date)
    return loads.snapshot_health(
        Dataset(spark, input_dir, settings).snapshots, date_range
    )


def timeline_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count zero-length, negative-length and truncated episodes, and sum the timeline gaps."""
    return records.audit_timeline(
        Dataset(spark, input_dir, settings).timeline, settings.run_date
    )


@returns_doubles
def identity_fanout_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find users with multiple identity links in an app, where join fan-out inflates revenue."""
    dataset = Dataset(spark, input_dir, settings)
    return records.identity_fanout(dataset.identities, dataset.purchases)


def install_record_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users dropped for a missing partner or put in a cohort after their first install."""
    dataset = Dataset(spark, input_dir, settings)
    return records.audit_install_records(
        dataset.users, dataset.partners, settings.install_days
    )


@returns_doubles
def revenue_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split booked revenue into amounts credited to installs, returns, both or neither."""
    dataset = Dataset(spark, input_dir, settings)
    install_players, eligible_returns = dataset.together(
        "install_players", "eligible_returns"
    )
    return revenue.reconcile_revenue(
        dataset.purchases, install_players, eligible_returns, dataset.credited_links
    )


@returns_doubles
def other_breakdown(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return user counts and revenue for each country and channel in the "Other" bucket."""
    return report.other_bucket_breakdown(
        Dataset(spark, input_dir, settings).ledger, settings
    )


@returns_doubles
def horizon_maturity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure cohort maturity at each horizon to identify cohorts with incomplete revenue."""
    return report.horizon_maturity(
        Dataset(spark, input_dir, settings).ledger, settings.run_date
    )


@returns_doubles
def report_overcount(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each report group's payer and revenue overcount from duplicate links and installs."""
    dataset = Dataset(spark, input_dir, settings)
    deduped = Dataset(spark, input_dir, settings)
    shared_dfs = dataset.together(
        "eligible_returns", "install_players", "credited_purchases"
    )
    deduped.eligible_returns, install_players, credited_purchases = shared_dfs
    deduped.purchases, deduped.payers = dataset.purchases, dataset.payers
    deduped.install_players = install_players.withColumn("weight", F.lit(1))
    deduped.credited_purchases = credited_purchases.counted_once()
    return report.compute_overcount(
        *run_concurrently(spark, lambda: dataset.report, lambda: deduped.report)
    )
