"""Queries for the cohort report's intermediate results, each computed from an input folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from recohort.functions.money import returns_doubles
from recohort.plans import coverage, reinstalls, returns
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings


def reinstall_events(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine reinstalls from the three feeds into one typed table, tagged paid or organic."""
    return Dataset(spark, folder, settings).events


def normal_reinstalls_asof(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join each return to its last activity in the latest prior snapshot, of any age."""
    dataset = Dataset(spark, folder, settings)
    return reinstalls.returns_with_latest_snapshot(dataset.events, dataset.snapshots)


def first_installs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's first-ever install per app, with its player and acquisition channel."""
    return Dataset(spark, folder, settings).first_installs


@returns_doubles
def install_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue per horizon and lifetime revenue for each install."""
    return Dataset(spark, folder, settings).install_revenue


def timeline_dedupe_first(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a gap-free timeline in which same-day duplicates do not truncate an episode."""
    return Dataset(spark, folder, replace(settings, dedupe_first=True)).timeline


def eligible_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select returns that qualify as reinstalls, bucketed by inactivity and numbered per user."""
    return Dataset(spark, folder, settings).eligible_returns


@returns_doubles
def reinstall_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each eligible return's revenue by horizon, up to the user's next return."""
    return Dataset(spark, folder, settings).reinstall_revenue


def episode_purchases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the purchases in each timeline episode, for drilling into attributed revenue."""
    dataset = Dataset(spark, folder, settings)
    dataset.purchases = dataset.raw_purchases
    return returns.episode_purchases(
        *dataset.together("staged_timeline", "linked_purchases")
    )


@returns_doubles
def attribution_ledger(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List installs and eligible returns per user. Installs also show first-return revenue."""
    return Dataset(spark, folder, settings).ledger


def missing_slices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the (app, day) slices that have no normal reinstalls."""
    return coverage.missing_slices(Dataset(spark, folder, settings).normal)


def coverage_matrix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a day-by-app matrix showing which slices contain normal reinstalls."""
    dataset = Dataset(spark, folder, settings)
    return coverage.coverage_matrix(dataset.normal, dataset.settings.apps)
