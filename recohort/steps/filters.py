"""Steps that select, tag, filter and combine rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.functions.money import returns_doubles
from recohort.plans import events, installs, links, report, returns, timeline
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings


def project_rename(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the identity links, renaming columns to match the other tables."""
    return links.link_rows(Dataset(spark, folder, settings).identities)


def tag_literal(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each upstream return record with its return type."""
    return timeline.upstream_returns(Dataset(spark, folder, settings).inputs.table)


def filter_reattribution(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the raw retargeting rows to reinstalls."""
    retargeting_df = Dataset(spark, folder, settings).feed_rows.filter(
        events.is_retargeting()
    )
    return events.filter_reattribution(retargeting_df).drop("feed", "install_time")


def filter_apps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter install records to the report's apps."""
    return events.filter_apps(Dataset(spark, folder, settings).users, settings.apps)


def filter_date_range(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter install records to the report's date range, including the entire last day."""
    in_range = settings.install_days.holds(F.col("install_datetime"))
    return Dataset(spark, folder, settings).users.filter(in_range)


def filter_eligible_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter episodes by the inactivity and first-install criteria, regardless of identity links."""
    dataset = Dataset(spark, folder, settings)
    episodes_df = returns.left_join_first_install(
        dataset.timeline, dataset.first_installs
    )
    return returns.filter_eligible_returns(episodes_df, settings.min_days_away)


def distinct_rows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The direct re-engagements without their repeated deliveries."""
    return (
        Dataset(spark, folder, settings).inputs.table("reengagements_direct").distinct()
    )


def compose_subqueries(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive install cohort members by chaining transformations on the raw install records."""
    dataset = Dataset(spark, folder, settings)
    first_installs_df = dataset.users.transform(
        installs.first_installs, dataset.partners, settings.apps
    )
    return first_installs_df.transform(installs.cohort_members, settings.install_days)


def union_reinstall_feeds(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the reinstalls from the three feeds, keeping their common columns."""
    dataset = Dataset(spark, folder, settings)
    return dataset.events.drop("feed", "install_date", "event_time", "month")


def union_return_types(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the four types of returns from all five sources, before episodes are built."""
    return Dataset(spark, folder, settings).returns


@returns_doubles
def union_ledger_branches(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union install and reinstall revenue, before the minus columns are added."""
    dataset = Dataset(spark, folder, settings)
    return report.union_ledger_branches(
        *dataset.together("install_revenue", "reinstall_revenue")
    )
