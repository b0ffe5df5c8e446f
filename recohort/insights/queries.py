"""Entry points that run each analysis on an input folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from recohort.functions.money import returns_doubles
from recohort.insights import absence, cohorts, last_touch, multi_touch, traffic
from recohort.insights.touches import Touches
from recohort.plans.dataset import Dataset
from recohort.plans.installs import join_partner
from recohort.settings import DEFAULTS, Settings
from recohort.sources.table import Table


@returns_doubles
def net_install_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each install cohort's revenue, net of the revenue from its users' first returns."""
    dataset = Dataset(spark, folder, settings)
    return cohorts.net_install_revenue(
        *dataset.together("install_revenue", "reinstall_revenue")
    )


@returns_doubles
def cohort_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute subtotals for the cohort report, whose distinct user counts are not additive."""
    return cohorts.cohort_rollup(Dataset(spark, folder, settings).ledger)


def cohort_ltv_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative revenue per user by month for each monthly install cohort."""
    dataset = Dataset(spark, folder, settings)
    return cohorts.ltv_curve(
        dataset.cohort_members, dataset.purchases, settings.last_full_month
    )


def cohort_curve_fit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a growth curve to each cohort's revenue per user and project it to 24 months."""
    return cohorts.fit_ltv_curves(cohort_ltv_curve(spark, folder, settings))


def cohort_return_rates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the users per cohort and channel who reinstall within 30, 90, 180 and 365 days."""
    dataset = Dataset(spark, folder, settings)
    return cohorts.return_rates(dataset.cohort_members, dataset.events)


def return_survival(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate, per app, the probability that a user has not reinstalled N days after install."""
    dataset = Dataset(spark, folder, settings)
    return cohorts.return_survival(
        dataset.cohort_members, dataset.events, settings.last_full_day
    )


@returns_doubles
def last_touch_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each purchase once, to its player's latest preceding install or reinstall."""
    dataset = Dataset(spark, folder, settings)
    installs = join_partner(dataset.users, dataset.partners)
    return last_touch.last_touch_revenue(
        Touches(dataset.events, dataset.links), installs, dataset.purchases
    )


def multi_touch_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each purchase equally among its player's reinstalls in the preceding year."""
    dataset = Dataset(spark, folder, settings)
    return multi_touch.multi_touch_revenue(
        Touches(dataset.events, dataset.links), dataset.purchases
    )


def paid_organic_mix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count paid and organic returns per app and month."""
    return traffic.paid_organic_mix(Dataset(spark, folder, settings).events)


def cross_app_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count returns to one app that are followed within 30 days by a return to another."""
    return traffic.cross_app_returns(Dataset(spark, folder, settings).events)


def rolling_returning_users(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct returning users per app and day over the trailing 1, 7 and 30 days."""
    return traffic.rolling_returning_users(Dataset(spark, folder, settings).events)


def daily_inactivity_mix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users per app and day, grouped by the report's inactivity buckets."""
    return absence.inactivity_distribution(Dataset(spark, folder, settings).snapshots)


def snapshot_comebacks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find reactivations after 30 inactive days in the snapshots and flag those a feed reported."""
    dataset = Dataset(spark, folder, settings)
    return absence.snapshot_comebacks(
        dataset.snapshots, dataset.events, settings.min_days_away
    )


def return_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute day 1, 7 and 30 retention for returning users."""
    dataset = Dataset(spark, folder, settings)
    return absence.return_retention(dataset.eligible_returns, dataset.snapshots)


def dormant_payer_audience(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the win-back audience: past payers who have been inactive for at least 30 days."""
    table = Table.in_scratch(spark, "dormant_payers")
    absence.export_dormant_payers(Dataset(spark, folder, settings), table)
    return table.read()
