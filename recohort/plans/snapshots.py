"""Activity snapshots: each user's last activity, as exported at a snapshot hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.times import (
    SECONDS_PER_DAY,
    day_to_epoch,
    epoch_to_day,
    from_epoch_millis,
)
from recohort.settings import DayRange


def midnight_snapshots(
    snapshots: DataFrame, date_range: DayRange | None = None
) -> DataFrame:
    """Filter to the daily midnight exports and add ``snapshot_date``.

    The range filter uses the raw ``hour`` column to allow predicate pushdown.
    """
    hour = F.col("hour")
    if date_range:
        start_epoch = day_to_epoch(F.lit(date_range.first))
        end_epoch = day_to_epoch(F.lit(date_range.last))
        snapshots = snapshots.filter(hour.between(start_epoch, end_epoch))
    daily_snapshots = snapshots.filter(hour % SECONDS_PER_DAY == 0)
    return daily_snapshots.withColumn("snapshot_date", epoch_to_day(hour))


def user_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_user`` and rename the column to ``user_id``."""
    return snapshots.filter(F.isnotnull("event_user")).withColumnRenamed(
        "event_user", "user_id"
    )


def summarize_exports(snapshots: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute row count, user count and latest activity per daily export of the per-project tables."""
    export_keys = ("app_short", "snapshot_date", "project_id")
    by_export = midnight_snapshots(snapshots, date_range).groupBy(*export_keys)
    return by_export.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_user").alias("user_count"),
        from_epoch_millis(F.max("last_active")).alias("latest_active"),
    )


def summarize_user_histories(snapshots: DataFrame) -> DataFrame:
    """Compute each user's row count, snapshot range and latest activity, with times as raw epochs."""
    return snapshots.groupBy("app_short", "event_user").agg(
        F.count("*").alias("row_count"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.max("last_active").alias("max_last_active"),
    )
