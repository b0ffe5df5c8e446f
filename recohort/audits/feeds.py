"""Audits of the three reinstall feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.labels import is_blank
from recohort.functions.money import total
from recohort.functions.times import days_between, month_start, parse_time
from recohort.operators.groups import nulls_last
from recohort.operators.joins import union_by_name
from recohort.plans.events import filter_apps, return_time_text, usable_events
from recohort.settings import DayRange
from recohort.sources.registry import lookup_project_id
from recohort.sources.schemas import USER_DAY_KEYS


def app_code_status(feed_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the row count and project lookup status for each app code in the feeds."""
    code_counts = feed_rows.groupBy("app_short").agg(F.count("*").alias("row_count"))
    resolved = lookup_project_id(code_counts, registry)
    return resolved.select(
        "app_short", "title", "platform", "project_id", "status", "row_count"
    )


def feed_quality(feed_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Count duplicate, invalid, wrong-month and late rows per feed and month. Counts overlap."""
    registered_apps = registry.select("app_short", F.lit(True).alias("registered"))
    df = feed_rows.groupBy(*feed_rows.columns).agg(F.count("*").alias("copies"))
    df = df.join(registered_apps, "app_short", "left")
    df = df.withColumn("returned_at", parse_time(return_time_text()))
    df = df.withColumn("delay", days_between("returned_at", parse_time("event_time")))
    checks = {
        "no_user": is_blank(F.col("customer_user_id")),
        "unknown_app": F.isnull("registered"),
        "bad_time": F.isnull("returned_at"),
        "wrong_month": F.col("month") != month_start("returned_at"),
        "late_rows": F.col("delay") > 0,
    }
    return df.groupBy("feed", "month").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[
            total(F.when(cond, F.col("copies"))).alias(name)
            for name, cond in checks.items()
        ],
        F.max("delay").alias("max_delay_days"),
    )


def claim_overlap(events: DataFrame) -> DataFrame:
    """Count same-day attribution conflicts per app, winning channel and competing channel.

    Events are deduplicated to each channel's earliest claim, so a return has one row per channel.
    """
    claims = usable_events(events).groupBy(
        *USER_DAY_KEYS, F.col("media_source").alias("rival")
    )
    claims = claims.agg(F.min("install_time").alias("claimed_at"))
    claim_window = Window.partitionBy(*USER_DAY_KEYS).orderBy(
        *nulls_last("claimed_at", "rival")
    )
    ranked = claims.withColumns(
        {
            "place": F.row_number().over(claim_window),
            "winner": F.first("rival").over(claim_window),
            "tied": F.col("claimed_at") == F.first("claimed_at").over(claim_window),
        }
    )
    channel_pairs = ranked.filter(F.col("place") > 1).groupBy(
        "app_short", "winner", "rival"
    )
    return channel_pairs.agg(
        F.count("*").alias("contested_returns"),
        F.count_if("tied").alias("tied_returns"),
    )


def return_funnel(
    events: DataFrame,
    feed_returns: DataFrame,
    eligible_returns: DataFrame,
    apps: Sequence[str],
    date_range: DayRange,
) -> DataFrame:
    """Count normal, lost, unclassified and reported feed returns per app and month."""
    scoped_events = filter_apps(events, apps).filter(
        date_range.holds(F.col("install_date"))
    )
    reported_returns = eligible_returns.filter(
        F.col("reinstall_type").isin("normal", "lost")
    )
    funnel_rows = union_by_name(
        [
            scoped_events.select(*USER_DAY_KEYS, F.lit("event").alias("step")),
            feed_returns.select(*USER_DAY_KEYS, F.col("reinstall_type").alias("step")),
            reported_returns.select(*USER_DAY_KEYS, F.lit("reported").alias("step")),
        ]
    )
    step = F.col("step")
    returns = funnel_rows.groupBy(*USER_DAY_KEYS).agg(
        F.count_if(step == "event").alias("events"),
        *[
            F.bool_or(step == name).alias(name)
            for name in ("normal", "lost", "reported")
        ],
    )
    is_unclassified = F.isnotnull("user_id") & ~F.col("normal") & ~F.col("lost")
    month = month_start("install_date").alias("return_month")
    return (
        returns.filter(F.col("events") > 0)
        .groupBy("app_short", month)
        .agg(
            F.sum("events").alias("event_count"),
            F.count("user_id").alias("return_count"),
            F.count_if("normal").alias("normal_count"),
            F.count_if("lost").alias("lost_count"),
            F.count_if(is_unclassified).alias("unclassified_count"),
            F.count_if("reported").alias("reported_count"),
        )
    )
