"""Reinstall eligibility and revenue attribution for returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.labels import inactivity_bucket, unmask_channel
from recohort.functions.times import days_between, day_start
from recohort.operators.groups import nulls_last
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.operators.periods import Period
from recohort.operators.sieve import BloomFilter
from recohort.plans.links import LINK_KEYS, link_rows
from recohort.plans.spend import LinkedPurchases, Payers
from recohort.settings import DEFAULTS, HORIZONS
from recohort.sources.schemas import REVENUE_COLUMNS, USER_KEYS, USER_DAY_KEYS
from recohort.sources.scratch import stage


def filter_linked_episodes(timeline: DataFrame, identities: DataFrame) -> DataFrame:
    """Keep the episodes whose user has an identity link in the same app."""
    return timeline.join(
        link_rows(identities).select(*USER_KEYS).distinct(), list(USER_KEYS), "semi"
    )


def left_join_first_install(
    episodes: DataFrame, first_installs: DataFrame
) -> DataFrame:
    """Left join each user's first install. Its time may be null, so ``has_install`` flags a match."""
    install_lookup = first_installs.select(
        *USER_KEYS,
        F.col("install_datetime").alias("first_install_time"),
        F.col("media_source").alias("first_media_source"),
        F.lit(True).alias("has_install"),
    )
    joined = episodes.join(install_lookup, list(USER_KEYS), "left").fillna(
        {"has_install": False}
    )
    return joined.select(*episodes.columns, *install_lookup.drop(*USER_KEYS).columns)


def _is_lost() -> Column:
    return F.col("reinstall_type") == "lost"


def _is_eligible_reinstall(min_days_away: int) -> Column:
    meets_min_inactivity = days_between("last_active", "install_time") >= min_days_away
    return F.col("reinstall_type").isin("normal", "hidden") & meets_min_inactivity


def filter_eligible_returns(episodes: DataFrame, min_days_away: int) -> DataFrame:
    """Keep returns with a prior install and enough inactivity, and lost returns with no install.

    Re-engagements are never eligible. Adds ``days_away``.
    """
    has_prior_install = F.col("first_install_time") <= F.col("install_time")
    is_known_user_return = _is_eligible_reinstall(min_days_away) & has_prior_install
    is_lost_user_return = _is_lost() & ~F.col("has_install")
    with_days_away = episodes.withColumn(
        "days_away", days_between("last_active", "install_time")
    )
    return with_days_away.filter(is_known_user_return | is_lost_user_return)


def number_episodes(episodes: DataFrame) -> DataFrame:
    """Number the episodes of each user and app by date, from 1. There is at most one per day."""
    user_window = Window.partitionBy(*USER_KEYS).orderBy(*nulls_last("install_date"))
    return episodes.withColumn(
        "return_number", F.row_number().over(user_window).cast("long")
    )


def eligible_returns(
    timeline: DataFrame,
    identities: DataFrame,
    first_installs: DataFrame,
    min_days_away: int = DEFAULTS.min_days_away,
) -> DataFrame:
    """Return the episodes that qualify as reinstalls, bucketed by inactivity and numbered per user."""
    prefiltered = timeline.filter(_is_eligible_reinstall(min_days_away) | _is_lost())
    candidates = left_join_first_install(
        filter_linked_episodes(prefiltered, identities), first_installs
    )
    return number_episodes(filter_eligible_returns(candidates, min_days_away)).select(
        "app_short",
        "user_id",
        "install_date",
        "install_time",
        "switch_date",
        "country_code",
        unmask_channel(F.col("media_source")).alias("media_source"),
        "reinstall_type",
        "days_away",
        inactivity_bucket(F.col("days_away")).alias("install_type"),
        "first_install_time",
        "first_media_source",
        "return_number",
    )


def credited_links(identities: DataFrame, first_installs: DataFrame) -> DataFrame:
    """Build the weighted user-player links used to attribute purchases to returns.

    Each identity row resolves to the player of the user's first install, falling back to its own
    player. A user with multiple links is therefore credited with the same purchases multiple times.
    """
    first_players = first_installs.select(
        *USER_KEYS, F.col("player_id").alias("first_player")
    )
    links = splittable_join(link_rows(identities), first_players, USER_KEYS, "left")
    resolved_links = links.withColumn(
        "player_id", F.coalesce("first_player", "player_id")
    )
    return (
        resolved_links.filter(known(*LINK_KEYS))
        .groupBy(*LINK_KEYS)
        .agg(F.count("*").alias("weight"))
    )


def credited_purchases(
    identities: DataFrame,
    first_installs: DataFrame,
    purchases: DataFrame,
    payers: Payers,
) -> LinkedPurchases:
    """Link users to the purchases attributed to their returns, pruning users with no paying player."""
    payer_rows = payers.sieve.sift(
        union_by_name([link_rows(identities), first_installs])
    )
    user_filter = BloomFilter(payer_rows, USER_KEYS, size=identities.count())
    links = credited_links(
        user_filter.sift(identities, ("id", "app")), user_filter.sift(first_installs)
    )
    return LinkedPurchases(links, purchases, payers)


def episode_periods(*columns: str) -> dict[str, Period]:
    """Return an episode's attribution period for each given revenue column (all by default).

    Horizon N covers the full return day through the end of day N, but ends before ``switch_date``.
    ``revenue_all`` runs from the return timestamp through ``switch_date`` inclusive. So a purchase
    at ``switch_date`` is attributed to two episodes, and ``revenue_7`` can exceed ``revenue_all``.
    """
    start = F.col("install_time")
    end = F.col("switch_date")
    horizon_periods = [
        Period(day_start(start), F.least(day_start(start, n + 1), end))
        for n in HORIZONS
    ]
    periods = dict(
        zip(
            REVENUE_COLUMNS, [*horizon_periods, Period.through(start, end)], strict=True
        )
    )
    return {name: periods[name] for name in columns or REVENUE_COLUMNS}


def episode_attribution_period() -> Period:
    """Return the period in which a purchase can count toward any of an episode's revenue columns."""
    return Period.through(day_start("install_time"), F.col("switch_date"))


def days_before_return(lookback_days: int) -> Period:
    """Return the lookback period before the return day (the earlier day if date and timestamp differ)."""
    return_day = F.least(day_start("install_time"), day_start("install_date"))
    return Period(day_start(return_day, -lookback_days), return_day)


def reinstall_revenue(
    returns: DataFrame,
    linked_purchases: LinkedPurchases,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add revenue by horizon to each eligible return; null where there are no purchase amounts."""
    return linked_purchases.totals(returns, episode_periods(), num_partitions).drop(
        "install_time", "days_away"
    )


def episode_purchases(
    timeline: DataFrame, linked_purchases: LinkedPurchases
) -> DataFrame:
    """Join episodes to their attributable purchases; an unmatched episode gets one null-padded row."""
    episodes = timeline.drop("country_code", "media_source", "last_active")
    matched = linked_purchases.within(episodes, episode_attribution_period())
    matched = stage(
        matched.select(*episodes.columns, "player_id", "created", "revenue_usd"),
        "found",
    )
    matched_keys = matched.select(*USER_DAY_KEYS).distinct()
    unmatched = splittable_join(
        episodes, matched_keys, USER_DAY_KEYS, "anti", nulls_match=True
    )
    return union_by_name([matched, unmatched]).withColumn(
        "days_after", days_between("install_time", "created")
    )
