"""Steps that apply ranking and analytic window operations to each user's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recohort.plans import events, installs, reinstalls, returns, timeline
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings


def first_event_per_day(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest backfill event per user, app and day, before snapshot filtering."""
    data = Dataset(spark, folder, settings)
    backfill_events = reinstalls.backfill_events(
        data.events, settings.apps, settings.backfill_days
    )
    return events.first_event_per_day(backfill_events)


def next_return_time(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate hidden reinstalls and add the time of the user's next one, or the run date."""
    hidden_reinstalls = Dataset(spark, folder, settings).inputs.table(
        "hidden_reinstalls"
    )
    return timeline.return_intervals(
        hidden_reinstalls, settings.run_date, dedupe_first=True
    )


def first_episode_per_day(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the timeline (earliest return of any type per user, app and day) without storing it."""
    return Dataset(spark, folder, settings).timeline


def first_install_ever(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's first-ever install time, which determines return eligibility."""
    data = Dataset(spark, folder, settings)
    return data.first_installs.select("app_short", "user_id", "install_datetime")


def first_install_in_range(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's first install in the report period, with its players and their records."""
    data = Dataset(spark, folder, settings)
    return installs.install_players(
        data.users, data.partners, settings.apps, settings.install_days
    )


def number_episodes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number all timeline episodes per user and app, regardless of eligibility."""
    return returns.number_episodes(Dataset(spark, folder, settings).timeline)
