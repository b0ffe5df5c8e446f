"""First installs per user and the revenue attributed to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import sparse_sum
from recohort.functions.times import day_of, days_between
from recohort.operators.groups import first_per_group
from recohort.operators.joins import (
    known,
    hint_shuffle_hash,
    splittable_join,
    union_by_name,
)
from recohort.operators.skew import HotKeys, spread
from recohort.plans.events import filter_apps
from recohort.plans.spend import Payers
from recohort.settings import HORIZONS, DayRange
from recohort.sources.schemas import PLAYER_KEYS, REVENUE_COLUMNS, USER_KEYS

INSTALL_COLUMNS = (
    "app_short",
    "user_id",
    "install_date",
    "country_code",
    "media_source",
)


def join_partner(users: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the acquisition channel to install records, dropping those with no matching partner."""
    return users.join(partners, "partner_id")


def first_installs(
    users: DataFrame, partners: DataFrame, apps: Sequence[str]
) -> DataFrame:
    """Return each user's first-ever install per app, with its player and channel."""
    records = join_partner(filter_apps(users, apps), partners)
    first_installs_df = first_per_group(
        records, USER_KEYS, ["install_datetime", "media_source", "player_id"]
    )
    return first_installs_df.select(
        "app_short", "user_id", "player_id", "install_datetime", "media_source"
    )


def cohort_members(first_installs_df: DataFrame, days: DayRange) -> DataFrame:
    """Return users whose first-ever install is in the date range, with its ``install_date``."""
    members = first_installs_df.filter(
        known("user_id") & days.holds(F.col("install_datetime"))
    )
    return members.withColumn("install_date", day_of("install_datetime"))


def install_players(
    users: DataFrame, partners: DataFrame, apps: Sequence[str], days: DayRange
) -> DataFrame:
    """Return each user's first install in the date range, with one row per associated player.

    This is not necessarily the user's first-ever install. ``weight`` is the number of install
    records, since a player's purchases are counted once per record.
    """
    in_scope = filter_apps(users, apps).filter(days.holds(F.col("install_datetime")))
    order_cols = ["install_datetime", "media_source", "country"]
    group_cols = [*USER_KEYS, *order_cols, "player_id"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(group_cols).agg(F.sum("count").alias("count"))

    records = join_partner(in_scope, partners).select(
        *group_cols, F.lit(1).alias("count")
    )
    records = HotKeys.find(in_scope, USER_KEYS).route(records, hot=sum_counts)
    return sum_counts(
        first_per_group(records, USER_KEYS, order_cols, with_ties=True)
    ).select(
        "app_short",
        "user_id",
        day_of("install_datetime").alias("install_date"),
        F.col("country").alias("country_code"),
        "media_source",
        "player_id",
        F.col("count").alias("weight"),
    )


def aggregate_spend_by_age(
    installs: DataFrame, purchases: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Add player spend aggregates to rows that have an ``install_date``.

    ``measures`` are evaluated over one row per purchase day, with ``age`` (calendar days since the
    install), ``revenue_usd`` and ``purchase_rows``. Both sides are reduced to daily grain before
    the join, so the work per player is bounded by the number of days, regardless of its purchase or
    user count. ``installs`` is read twice.
    """
    daily_spend = purchases.groupBy(*PLAYER_KEYS, day_of("created").alias("day")).agg(
        F.sum("revenue_usd").alias("revenue_usd"), F.count("*").alias("purchase_rows")
    )
    install_keys = [*PLAYER_KEYS, "install_date"]
    joined = (
        installs.select(*install_keys).distinct().join(daily_spend, list(PLAYER_KEYS))
    )
    joined = joined.withColumn("age", days_between("install_date", "day"))
    spend = joined.groupBy(*install_keys).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return splittable_join(installs, spend, install_keys, "left")


def install_horizons() -> dict[str, Column]:
    """Build sums for revenue before day N (including pre-install purchases) and lifetime revenue."""
    amounts = [F.when(F.col("age") < days, F.col("revenue_usd")) for days in HORIZONS]
    return dict(
        zip(REVENUE_COLUMNS, map(F.sum, [*amounts, F.col("revenue_usd")]), strict=True)
    )


def install_revenue(
    players: DataFrame,
    purchases: DataFrame,
    payers: Payers | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per install in ``install_players`` with its revenue, or null if no amounts.

    Pre-aggregating purchases by day costs an extra shuffle, so it is only done for hot players.
    Pass ``payers`` if it has already been computed for ``purchases``. The result is repartitioned
    by user if ``num_partitions`` is given.
    """
    payers, horizons = payers or Payers(purchases), install_horizons()
    paying_players, hot_keys = payers.among(players)
    paying_players = paying_players.drop("purchase_rows")

    def aggregate_directly(df: DataFrame) -> DataFrame:
        joined = hint_shuffle_hash(df).join(
            payers.ordinary_purchases, list(PLAYER_KEYS)
        )
        with_age = joined.withColumn("age", days_between("install_date", "created"))
        aggs = [expr.alias(name) for name, expr in horizons.items()]
        return with_age.groupBy(df.columns).agg(*aggs)

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return aggregate_spend_by_age(df, purchases.filter(hot_keys.test), horizons)

    spend = union_by_name(
        [
            players.select(*INSTALL_COLUMNS),
            hot_keys.route(
                paying_players, ordinary=aggregate_directly, hot=aggregate_by_day
            ),
        ]
    )
    sums = [
        sparse_sum(spend, F.col(name) * F.col("weight")).alias(name)
        for name in REVENUE_COLUMNS
    ]
    return spread(spend, USER_KEYS, num_partitions).groupBy(*INSTALL_COLUMNS).agg(*sums)
