"""Entry points for the approximate queries, each computed from an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recohort.functions.money import returns_doubles
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings
from recohort.sketches import distinct, frequent, quantiles
from recohort.sources.table import Table


def approx_returning_users(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct returning users per app and period, using only the stored daily summaries."""
    summary_table = Table.in_scratch(spark, "daily_summaries")
    distinct.store_daily_summaries(
        Dataset(spark, folder, settings).events, summary_table
    )
    return distinct.returning_users_by_period(summary_table.read())


@returns_doubles
def approx_cohort_payers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct installer and payer counts as a preview of the report."""
    return distinct.cohort_payers(Dataset(spark, folder, settings).ledger)


def approx_channel_overlap(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the returning users shared by each pair of channels, to find audiences paid for twice."""
    return distinct.channel_overlap(Dataset(spark, folder, settings).events)


def approx_absence_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate inactivity quantiles per app and return type, to check the report's bucket bounds."""
    return quantiles.absence_quantiles(Dataset(spark, folder, settings).timeline)


@returns_doubles
def approx_spend_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of first-year spend among paying installers, per app and channel."""
    return quantiles.spend_quantiles(Dataset(spark, folder, settings).install_revenue)


def heavy_ids(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find placeholder and shared ids that make up at least 1% of a table and would skew its counts."""
    inputs = Dataset(spark, folder, settings).inputs
    ids_by_table = {
        name: inputs.table(name).select(column)
        for name, column in frequent.ID_COLUMNS.items()
    }
    return frequent.heavy_ids(ids_by_table)
