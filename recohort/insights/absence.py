"""User inactivity, reactivation and retention analyses based on activity snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.labels import inactivity_bucket
from recohort.functions.money import decimals_to_doubles
from recohort.functions.times import (
    day_to_epoch,
    days_between,
    epoch_to_day,
    from_epoch_millis,
    from_epoch_seconds,
    month_start,
    run_time,
)
from recohort.operators.joins import splittable_join, union_by_name
from recohort.operators.ordered import (
    MAX,
    asof_join,
    with_running_aggregates,
    with_lead,
)
from recohort.operators.skew import HotKeys
from recohort.plans.dataset import Dataset
from recohort.plans.snapshots import midnight_snapshots, user_snapshots
from recohort.plans.spend import player_spend
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS
from recohort.sources.scratch import stage
from recohort.sources.table import TableLayout, Table

RETENTION_DAYS = (1, 7, 30)

# Partition by a copy of the app code, because directory names cannot represent every string.
_BY_APP_LAYOUT = TableLayout("app", "app_short", sort_by=("user_id",))


def _latest_active_day() -> Column:
    return epoch_to_day(F.max("last_active") / 1000)


def inactivity_distribution(snapshots: DataFrame) -> DataFrame:
    """Count users per app, day and inactivity bucket, with each bucket's share of daily users."""
    snapshot_keys = ["app_short", "snapshot_date"]
    users = midnight_snapshots(user_snapshots(snapshots)).groupBy(
        "user_id", *snapshot_keys
    )
    users = users.agg(
        days_between(_latest_active_day(), "snapshot_date").alias("days_away")
    )
    days_away = F.col("days_away")
    fallback_bucket = F.when(days_away.isNull(), "unknown").otherwise("active")
    bucket = F.coalesce(inactivity_bucket(days_away), fallback_bucket)
    buckets = users.groupBy(*snapshot_keys, bucket.alias("bucket")).agg(
        F.count("*").alias("user_count")
    )
    total_users = F.sum("user_count").over(Window.partitionBy(*snapshot_keys))
    return buckets.withColumn("user_share", F.col("user_count") / total_users)


def snapshot_comebacks(
    snapshots: DataFrame, events: DataFrame, min_days_away: int
) -> DataFrame:
    """Find users dormant in one snapshot and active in the next, and flag those a feed reported."""
    activity = user_snapshots(snapshots).filter(F.isnotnull("last_active"))
    last_active = from_epoch_millis(F.max("last_active"))
    states = activity.groupBy(*USER_KEYS, "hour").agg(last_active.alias("left_at"))
    states = states.withColumn("absent_at", from_epoch_seconds("hour"))
    lead_columns = {"snapshot_time": "absent_at", "seen_again": "left_at"}
    pairs = with_lead(
        states,
        USER_KEYS,
        ["absent_at"],
        lead_columns,
        HotKeys.find(activity, USER_KEYS),
    )
    was_dormant = days_between("left_at", "absent_at") >= min_days_away
    reactivations = pairs.filter(
        was_dormant & (F.col("seen_again") > F.col("absent_at"))
    )
    reactivations = stage(
        reactivations.select(
            "app_short", "user_id", "snapshot_time", "left_at", "seen_again"
        ),
        "comebacks",
    )

    hot_keys = HotKeys.find(
        union_by_name(df.select(*USER_KEYS) for df in (reactivations, events)),
        USER_KEYS,
    )
    return asof_join(
        reactivations, events, USER_KEYS, "snapshot_time", ["install_time"], hot_keys
    ).select(
        *reactivations.columns,
        days_between("left_at", "seen_again").alias("days_away"),
        F.coalesce(F.col("match.install_time") > F.col("left_at"), F.lit(False)).alias(
            "reported"
        ),
    )


def return_retention(eligible_returns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute day-N observed counts, retained counts and retention rates for returns.

    A snapshot covers the days before its own date and shows activity up to ``last_active``. Each
    return only needs the running maximum of both as of its ``switch_date``, which avoids a join.
    """
    last_observed_day = F.date_sub(epoch_to_day("hour"), 1)
    valid_snapshots = user_snapshots(snapshots).filter(
        F.col("last_active") / 1000 <= F.col("hour")
    )
    states = (
        valid_snapshots.groupBy(*USER_KEYS, "hour")
        .agg(_latest_active_day().alias("active"))
        .select(
            *USER_KEYS,
            from_epoch_seconds("hour").alias("switch_date"),
            last_observed_day.alias("observed"),
            F.least(last_observed_day, "active").alias("retained"),
        )
    )
    combined = union_by_name(
        [eligible_returns.filter(F.isnotnull("install_time")), states]
    )
    aggregates = {"observed": MAX, "retained": MAX}
    returns = with_running_aggregates(
        combined,
        USER_KEYS,
        ["switch_date"],
        aggregates,
        HotKeys.find(states, USER_KEYS),
    )

    measures = [F.count("*").alias("return_count")]
    for days in RETENTION_DAYS:
        observed, retained = (
            F.count_if(days_between("install_time", name) >= days)
            for name in aggregates
        )
        day_measures = {
            "observed": observed,
            "retained": retained,
            "retention": F.try_divide(retained, observed),
        }
        measures += [
            value.alias(f"{name}_{days}") for name, value in day_measures.items()
        ]
    month = month_start("install_date").alias("install_month")
    group_keys = "app_short", month, "media_source", "install_type"
    return (
        returns.filter(F.isnotnull("install_time")).groupBy(*group_keys).agg(*measures)
    )


def dormant_payers(
    snapshots: DataFrame,
    links: DataFrame,
    purchases: DataFrame,
    run_date: date,
    min_days_away: int,
) -> DataFrame:
    """Return users with positive lifetime revenue who are dormant as of the run date.

    Snapshot rows whose last activity is later than their export time are ignored as invalid.
    """
    hour = F.col("hour")
    is_valid = (hour <= day_to_epoch(F.lit(run_date))) & (
        F.col("last_active") / 1000 <= hour
    )
    dormant_users = (
        user_snapshots(snapshots)
        .filter(is_valid)
        .groupBy(*USER_KEYS)
        .agg(_latest_active_day().alias("last_active_date"))
        .withColumn("days_away", days_between("last_active_date", F.lit(run_date)))
        .filter(F.col("days_away") >= min_days_away)
    )
    players = player_spend(purchases.filter(F.col("created") < run_time(run_date)))
    users = splittable_join(links, players, PLAYER_KEYS).groupBy(*USER_KEYS)
    payers = users.agg(F.sum("spend").alias("lifetime_revenue")).filter(
        "lifetime_revenue > 0"
    )
    return dormant_users.join(decimals_to_doubles(payers), list(USER_KEYS)).select(
        "app_short",
        "user_id",
        "last_active_date",
        "days_away",
        inactivity_bucket(F.col("days_away")).alias("bucket"),
        "lifetime_revenue",
    )


def export_dormant_payers(dataset: Dataset, table: Table) -> None:
    """Write the dormant payers partitioned by app, overwriting the previous export."""
    run_date = dataset.settings.run_date
    min_days_away = dataset.settings.min_days_away
    audience = dormant_payers(
        dataset.snapshots, dataset.links, dataset.purchases, run_date, min_days_away
    )
    dataset.inputs.check_opened()
    table.overwrite(audience, _BY_APP_LAYOUT)
    table.free_replaced()
