"""Steps that join tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.functions.money import returns_doubles
from recohort.operators.joins import splittable_join
from recohort.plans import installs, links, reinstalls, report, returns
from recohort.plans.dataset import Dataset
from recohort.plans.spend import player_spend
from recohort.settings import DEFAULTS, Settings
from recohort.sources.schemas import MINUS_REVENUE_COLUMNS, PLAYER_KEYS


def _lost_candidates(dataset: Dataset) -> DataFrame:
    return reinstalls.lost_candidates(
        dataset.events, dataset.settings.apps, dataset.settings.lost_days
    )


def join_activity_snapshot(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join every backfill event, not just the first per day, to that day's last-activity value."""
    dataset = Dataset(spark, folder, settings)
    scope = (settings.apps, settings.backfill_days)
    activity_df = reinstalls.daily_activity(dataset.snapshots, *scope)
    events_df = reinstalls.backfill_events(dataset.events, *scope)
    events_df = events_df.drop("feed", "traffic", "event_time", "month").distinct()
    return reinstalls.join_activity_snapshot(events_df, activity_df)


def join_partner(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join install records to their partner's media source, dropping unknown partners."""
    dataset = Dataset(spark, folder, settings)
    return installs.join_partner(dataset.users, dataset.partners)


def join_identity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The candidates for lost reinstalls, once per identity link of their user in any app."""
    dataset = Dataset(spark, folder, settings)
    all_links_df = links.link_rows(dataset.identities)
    return links.join_identity(_lost_candidates(dataset), all_links_df, match_app=False)


@returns_doubles
def left_join_purchases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join counted installs to their player's purchase count and revenue; null if none."""
    dataset = Dataset(spark, folder, settings)
    measures = {name: F.sum(name) for name in ("purchase_rows", "revenue_usd")}
    return installs.aggregate_spend_by_age(
        dataset.install_players, dataset.purchases, measures
    )


def left_join_first_install(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join each episode to its user's first-ever install."""
    dataset = Dataset(spark, folder, settings)
    return returns.left_join_first_install(dataset.timeline, dataset.first_installs)


@returns_doubles
def join_fallback_key(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join returning users to spend by first-install player, falling back to identity links."""
    dataset = Dataset(spark, folder, settings)
    return splittable_join(
        dataset.credited_links, player_spend(dataset.purchases), PLAYER_KEYS, "left"
    )


@returns_doubles
def left_join_first_return(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join each counted install to the revenue of its user's first eligible return."""
    dataset = Dataset(spark, folder, settings)
    ledger_df = report.union_ledger_branches(
        *dataset.together("install_revenue", "reinstall_revenue")
    )
    installs_df = report.with_first_return_revenue(ledger_df).filter(
        report.is_install()
    )
    return installs_df.select(*installs.INSTALL_COLUMNS, *MINUS_REVENUE_COLUMNS)


def anti_join_known_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The candidates for lost reinstalls whose user has no normal reinstall of that app."""
    dataset = Dataset(spark, folder, settings)
    return reinstalls.anti_join_known_returns(_lost_candidates(dataset), dataset.normal)


def anti_join_known_users(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return identity links where neither the user nor the player has an install record."""
    dataset = Dataset(spark, folder, settings)
    return reinstalls.anti_join_known_users(
        links.link_rows(dataset.identities), dataset.users
    )


@returns_doubles
def join_purchases_to_episodes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each eligible return to the purchases in its attribution window.

    ``weight`` is the number of times each purchase is counted.
    """
    dataset = Dataset(spark, folder, settings)
    joined_df = dataset.credited_purchases.within(
        dataset.eligible_returns, returns.episode_attribution_period()
    )
    purchase_cols = ("player_id", "created", "revenue_usd", "weight")
    return joined_df.select("app_short", "user_id", "install_date", *purchase_cols)
