"""Audits of the timeline, the identity links and the install records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import total
from recohort.functions.times import day_of, run_time, seconds_between
from recohort.operators.joins import known, splittable_join
from recohort.plans.links import LINK_KEYS, link_rows
from recohort.plans.spend import player_spend
from recohort.settings import DayRange
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS

# A timeline has at most one row per user and day, which bounds the window partition size.
_NEXT_LATER_START = """
    min(install_time) OVER (
        PARTITION BY user_id, app_short ORDER BY install_time DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
"""


def audit_timeline(timeline: DataFrame, run_date: date) -> DataFrame:
    """Count zero-length, negative-length and truncated episodes and sum gaps per app and type."""
    start = F.col("install_time")
    end = F.col("switch_date")
    run_ts = run_time(run_date)
    episodes = timeline.withColumn(
        "next_start", F.coalesce(F.expr(_NEXT_LATER_START), run_ts)
    )
    is_truncated = start.isNotNull() & (end < F.col("next_start"))
    return episodes.groupBy("app_short", "reinstall_type").agg(
        F.count("*").alias("episodes"),
        F.count_if(start.isNull()).alias("untimed"),
        F.count_if(start.isNotNull() & (end == run_ts)).alias("open_episodes"),
        F.count_if(end == start).alias("zero_length"),
        F.count_if(end < start).alias("backward"),
        F.count_if(is_truncated).alias("cut_short"),
        total(F.when(is_truncated, seconds_between(end, "next_start"))).alias(
            "uncovered_seconds"
        ),
    )


def identity_fanout(identities: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find users with multiple identity rows in an app, with revenue before and after fan-out."""
    links = (
        link_rows(identities)
        .filter(known(*USER_KEYS))
        .groupBy(*LINK_KEYS)
        .agg(F.count("*").alias("rows"))
    )
    links = splittable_join(links, player_spend(purchases), PLAYER_KEYS, "left")
    per_user = links.groupBy("app_short", "user_id").agg(
        F.sum("rows").alias("link_rows"),
        total(F.when(F.isnull("player_id"), F.col("rows"))).alias("null_links"),
        F.count("player_id").alias("player_count"),
        total("spend").alias("revenue_once"),
        total(F.col("spend") * F.col("rows")).alias("revenue_per_link"),
    )
    return per_user.filter(F.col("link_rows") > 1)


def audit_install_records(
    users: DataFrame, partners: DataFrame, date_range: DayRange
) -> DataFrame:
    """Count users per app that the report drops or puts in a cohort after their first install."""
    has_partner = F.isnotnull("has_partner")
    installed_at = F.col("install_datetime")
    installs = users.join(
        partners.select("partner_id", F.lit(True).alias("has_partner")),
        "partner_id",
        "left",
    )
    per_user = installs.groupBy(*USER_KEYS).agg(
        F.count("*").alias("install_rows"),
        F.count_if(~has_partner).alias("no_partner_rows"),
        (F.min(installed_at) != F.max(installed_at)).alias("repeat_installers"),
        F.bool_and(~has_partner).alias("dropped_users"),
        (
            F.bool_or(has_partner & (day_of(installed_at) < date_range.first))
            & F.bool_or(has_partner & date_range.holds(installed_at))
        ).alias("shifted_users"),
    )
    flags = ("repeat_installers", "dropped_users", "shifted_users")
    return per_user.groupBy("app_short").agg(
        F.sum("install_rows").alias("install_rows"),
        F.sum("no_partner_rows").alias("no_partner_rows"),
        F.count("user_id").alias("user_count"),
        *[
            F.count_if(F.col(flag) & F.isnotnull("user_id")).alias(flag)
            for flag in flags
        ],
    )
