"""Steps that aggregate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recohort.functions.money import returns_doubles
from recohort.operators.groups import summarize_users
from recohort.plans import coverage, report
from recohort.plans.dataset import Dataset
from recohort.plans.returns import episode_periods
from recohort.settings import DEFAULTS, Settings
from recohort.sources.schemas import REPORT_GROUP_KEYS, REVENUE_COLUMNS

*_HORIZON_REVENUE, _ALL_REVENUE = REVENUE_COLUMNS


@returns_doubles
def sum_lifetime_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum lifetime revenue per installing user; null for non-payers."""
    dataset = Dataset(spark, folder, settings)
    return dataset.install_revenue.select("app_short", "user_id", _ALL_REVENUE)


@returns_doubles
def sum_install_horizons(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum revenue per installing user and horizon, excluding the horizon's last day."""
    dataset = Dataset(spark, folder, settings)
    return dataset.install_revenue.select("app_short", "user_id", *_HORIZON_REVENUE)


def _return_revenue(dataset: Dataset, *columns: str) -> DataFrame:
    totals_df = dataset.credited_purchases.totals(
        dataset.eligible_returns, episode_periods(*columns)
    )
    return totals_df.select("app_short", "user_id", "install_date", *columns)


@returns_doubles
def sum_return_horizons(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum revenue per eligible return through each horizon's last day, capped at the switch date."""
    return _return_revenue(Dataset(spark, folder, settings), *_HORIZON_REVENUE)


@returns_doubles
def sum_episode_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum revenue per eligible return over its entire episode, with inclusive bounds."""
    return _return_revenue(Dataset(spark, folder, settings), _ALL_REVENUE)


def _aggregate_by_report_group(dataset: Dataset, **measures: dict) -> DataFrame:
    ledger_df = report.with_report_group(dataset.ledger, dataset.settings)
    return summarize_users(ledger_df, REPORT_GROUP_KEYS, **measures)


def count_installs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct users per report group, excluding hidden returns."""
    dataset = Dataset(spark, folder, settings)
    return _aggregate_by_report_group(
        dataset, users={"installs": report.counts_as_install()}
    )


def count_payers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct paying users per report group for each of the ten revenue columns."""
    conditions = report.payer_conditions(report.LEDGER_AMOUNTS)
    return _aggregate_by_report_group(
        Dataset(spark, folder, settings), users=conditions
    )


@returns_doubles
def sum_zero_filled(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the ten revenue columns per report group, treating null as 0."""
    sums = {name: name for name in report.LEDGER_AMOUNTS}
    return _aggregate_by_report_group(Dataset(spark, folder, settings), sums=sums)


def count_slice_presence(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the (app, day) slices that contain normal reinstalls."""
    return coverage.slice_presence(Dataset(spark, folder, settings).normal)


def pivot_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the loaded slices into one row per day and one column per app."""
    return coverage.coverage_matrix(
        count_slice_presence(spark, folder, settings), settings.apps
    )


def unpivot_missing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot empty coverage matrix cells into missing slices, including apps with no rows."""
    return coverage.unpivot_missing(pivot_coverage(spark, folder, settings))
