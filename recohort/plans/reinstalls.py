"""Classify feed events as normal reinstalls (known users) or lost reinstalls (unknown users)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    epoch_to_day,
    from_epoch_millis,
    from_epoch_seconds,
    day_start,
    month_start,
)
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.operators.sieve import BloomFilter
from recohort.plans.events import (
    filter_apps,
    filter_months,
    first_event_per_day,
    usable_events,
)
from recohort.plans.links import join_identity
from recohort.plans.snapshots import midnight_snapshots, user_snapshots
from recohort.settings import DEFAULTS, DayRange
from recohort.sources.schemas import RETURN_COLUMNS, USER_KEYS, USER_DAY_KEYS
from recohort.sources.scratch import stage


def filter_matching_month(events: DataFrame) -> DataFrame:
    return events.filter(F.col("month") == month_start("install_date"))


def backfill_events(
    events: DataFrame, apps: Sequence[str], days: DayRange
) -> DataFrame:
    """Select events in the backfill range whose ``month`` matches their install date."""
    in_months = filter_months(filter_apps(events, apps), days)
    return filter_matching_month(in_months).filter(days.holds(F.col("install_date")))


def daily_activity(
    snapshots: DataFrame, apps: Sequence[str], days: DayRange
) -> DataFrame:
    return snapshot_activity(filter_apps(snapshots, apps), days)


def snapshot_activity(snapshots: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Extract last activity from each midnight snapshot, keyed by app, user and install date."""
    return midnight_snapshots(snapshots, days).select(
        "app_short",
        F.col("event_user").alias("user_id"),
        F.col("snapshot_date").alias("install_date"),
        from_epoch_millis("last_active").alias("last_active"),
    )


def join_activity_snapshot(returns: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``last_active`` to each return from the same day's snapshot.

    Returns with no snapshot row are dropped, and conflicting snapshot rows yield one row per value.
    ``returns`` must be distinct. Snapshot rows are deduplicated before the shuffle, so the join
    produces no redundant rows.
    """
    return returns.join(activity.distinct(), list(USER_DAY_KEYS)).select(
        *RETURN_COLUMNS
    )


def normal_reinstalls(
    events: DataFrame, snapshots: DataFrame, apps: Sequence[str], days: DayRange
) -> DataFrame:
    """Select each user's first return per app and day, if the user is in that day's snapshot."""
    events = backfill_events(events, apps, days)
    activity = daily_activity(snapshots, apps, days)
    bloom_filter = BloomFilter(events, USER_DAY_KEYS, size=activity.count())
    return join_activity_snapshot(
        first_event_per_day(events), bloom_filter.sift(activity)
    )


def returns_with_latest_snapshot(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add last activity to all daily returns, from the latest snapshot as of the start of the day.

    Unlike normal reinstalls, returns are kept when a snapshot export is missing. A snapshot takes
    effect at the first midnight at or after it, so both sides are aggregated to one row per user
    and day before the window function.
    """
    effective_date = epoch_to_day(F.col("hour") + (SECONDS_PER_DAY - 1))
    states = user_snapshots(snapshots).select(
        *USER_KEYS,
        effective_date.alias("install_date"),
        F.struct("hour", "last_active").alias("state"),
    )
    returns = usable_events(events).select(*USER_DAY_KEYS, "install_time")
    daily = union_by_name([returns, states]).groupBy(*USER_DAY_KEYS)
    daily = daily.agg(
        F.min("install_time").alias("install_time"), F.max("state").alias("state")
    )
    user_window = Window.partitionBy(*USER_KEYS).orderBy("install_date")
    latest_state = F.last("state", ignorenulls=True).over(user_window)
    last_active = from_epoch_millis("state.last_active")
    return (
        daily.withColumn("state", latest_state)
        .filter(known("install_time"))
        .select(
            "app_short",
            "user_id",
            "install_date",
            "install_time",
            from_epoch_seconds("state.hour").alias("snapshot_time"),
            last_active.alias("last_active"),
            days_between(last_active, "install_date").alias("days_away"),
        )
    )


def lost_candidates(
    events: DataFrame, apps: Sequence[str], days: DayRange
) -> DataFrame:
    """Select each user's first event per day across apps, from events logged in the date range."""
    in_months = filter_months(filter_apps(events, apps), days)
    in_range = in_months.filter(known("user_id") & days.holds(F.col("event_time")))
    return first_event_per_day(in_range, ["user_id"])


def anti_join_known_returns(candidates: DataFrame, normal: DataFrame) -> DataFrame:
    """Drop candidates whose user has a normal reinstall of the same app on any day."""
    return candidates.join(
        normal.select(*USER_KEYS).distinct(), list(USER_KEYS), "anti"
    )


def anti_join_known_users(links: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the links whose user id or player id has an install record in any app."""

    def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return splittable_join(left, right.select(key).distinct(), [key], "anti")

    unmatched = stage(anti_join(links, users, "user_id"), "strangers")
    return anti_join(
        unmatched, BloomFilter(unmatched, ["player_id"]).sift(users), "player_id"
    )


def impute_last_active(
    day: Column | str, days_away: int = DEFAULTS.assumed_days_away
) -> Column:
    """Impute last activity as ``days_away`` days before ``day``, for users with no snapshot."""
    return day_start(day, -days_away)


def lost_reinstalls(
    candidates: DataFrame,
    unknown_links: DataFrame,
    normal: DataFrame,
    assumed_days_away: int = DEFAULTS.assumed_days_away,
) -> DataFrame:
    """Select returns by linked users with no install record and no normal reinstall of that app.

    ``unknown_links`` is the output of ``anti_join_known_users``. Each return appears once per link
    its user has in any app, so the result may contain duplicates.
    """
    without_normal = anti_join_known_returns(candidates, normal)
    lost = join_identity(without_normal, unknown_links, match_app=False)
    last_active = impute_last_active("install_date", assumed_days_away)
    return lost.withColumn("last_active", last_active).select(*RETURN_COLUMNS)
