"""Parse the three raw feeds into typed reinstall events."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.times import day_of, parse_time
from recohort.operators.groups import first_per_group
from recohort.operators.joins import known, union_by_name
from recohort.settings import DayRange
from recohort.sources.inputs import FEEDS
from recohort.sources.schemas import RETURN_COLUMNS, USER_KEYS, USER_DAY_KEYS


def feed_rows(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the three raw feeds, tagged by ``feed``. ``read_table`` may be batch or streaming."""
    return union_by_name(
        read_table(name).select(F.lit(feed).alias("feed"), "*")
        for feed, name in FEEDS.items()
    )


def is_retargeting() -> Column:
    return F.col("feed") == "retargeting"


def return_time_text() -> Column:
    """Select the unparsed return timestamp. The retargeting feed only has the logged event time."""
    return F.when(is_retargeting(), F.col("event_time")).otherwise(
        F.col("install_time")
    )


def filter_reattribution(df: DataFrame) -> DataFrame:
    """Keep the raw rows that report a reinstall. This drops most retargeting rows."""
    is_reattribution = F.col("retargeting_conversion_type") == "reattribution"
    return df.filter(
        ~is_retargeting() | (is_reattribution & (F.col("event_name") == "install"))
    )


def reinstall_events(df: DataFrame) -> DataFrame:
    """Parse raw feed rows into reinstall events, keeping duplicates and unparseable timestamps."""
    events = filter_reattribution(df).withColumn("time_text", return_time_text())
    # Wrap the expression in a generator so Spark does not inline it into every downstream filter.
    events = events.withColumn(
        "install_time", F.explode(F.array(parse_time("time_text")))
    )
    return events.select(
        "feed",
        F.when(F.col("feed") == "organic", "organic")
        .otherwise("paid")
        .alias("traffic"),
        "app_short",
        F.col("customer_user_id").alias("user_id"),
        day_of("install_time").alias("install_date"),
        "install_time",
        parse_time("event_time").alias("event_time"),
        "country_code",
        "media_source",
        "month",
    )


def filter_apps(df: DataFrame, apps: Sequence[str]) -> DataFrame:
    return df.filter(F.col("app_short").isin(list(apps)))


def filter_months(df: DataFrame, days: DayRange) -> DataFrame:
    """Keep feed rows whose ``month`` overlaps the date range, pruning any month partitions."""
    return df.filter(days.months.holds(F.col("month")))


def usable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user, app and install time."""
    return events.filter(known(*USER_KEYS, "install_time"))


def first_event_per_day(
    events: DataFrame, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Deduplicate to the earliest event per key and day, as feeds often report the same return."""
    tiebreakers = [
        name
        for name in ("app_short", "media_source", "country_code")
        if name not in keys
    ]
    projected = events.select(
        [name for name in RETURN_COLUMNS if name != "last_active"]
    )
    return first_per_group(
        projected, [*keys, "install_date"], ["install_time", *tiebreakers]
    )


def daily_returns(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user, app and day, with the earliest ``install_time``."""
    by_user_day = usable_events(events).groupBy(*USER_DAY_KEYS)
    return by_user_day.agg(F.min("install_time").alias("install_time"))
