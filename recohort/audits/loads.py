"""Audits of the daily loads: causes of empty slices and snapshot data quality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.labels import first_matching_label
from recohort.functions.times import month_key, millis_to_seconds
from recohort.operators.joins import union_by_name
from recohort.plans.coverage import planned_slices, slice_grid
from recohort.plans.reinstalls import backfill_events, daily_activity
from recohort.plans.snapshots import midnight_snapshots
from recohort.settings import DayRange
from recohort.sources.schemas import SLICE_KEYS

# Each snapshot's user count is compared with the median over this many preceding days.
_BASELINE_DAYS = 7


def slice_status(
    events: DataFrame,
    snapshots: DataFrame,
    normal_reinstalls: DataFrame,
    apps: Sequence[str],
    date_range: DayRange,
) -> DataFrame:
    """Return the event, snapshot and loaded row counts and the load status per planned slice."""
    count_sources = {
        "event_count": backfill_events(events, apps, date_range),
        "snapshot_rows": daily_activity(snapshots, apps, date_range),
        "loaded_rows": normal_reinstalls,
    }
    sources = {
        "planned": planned_slices(events.sparkSession, apps, date_range),
        **count_sources,
    }
    combined = union_by_name(
        df.select(*SLICE_KEYS, F.lit(1).alias(name)) for name, df in sources.items()
    )
    slice_counts = combined.groupBy(*SLICE_KEYS).agg(
        *[F.count(name).alias(name) for name in sources]
    )
    status_conditions = {
        "loaded": F.col("loaded_rows") > 0,
        "no_events": F.col("event_count") == 0,
        "no_snapshot": F.col("snapshot_rows") == 0,
    }
    return slice_counts.filter(F.col("planned") > 0).select(
        *SLICE_KEYS,
        month_key("install_date").alias("month_key"),
        *count_sources,
        first_matching_label(status_conditions, otherwise="no_match").alias("status"),
    )


def snapshot_health(snapshots: DataFrame, date_range: DayRange) -> DataFrame:
    """Return row, user and conflict counts and a volume drop flag per app and snapshot date."""
    extended_range = DayRange(
        date_range.first - timedelta(days=_BASELINE_DAYS), date_range.last
    )
    snapshot_keys = ["app_short", "snapshot_date"]
    active_seconds = millis_to_seconds("last_active")
    is_partly_null = F.count("last_active").between(1, F.count("*") - 1)
    per_user = midnight_snapshots(snapshots, extended_range).groupBy(
        "event_user", *snapshot_keys
    )
    per_user = per_user.agg(
        F.count("*").alias("rows"),
        ((F.min(active_seconds) != F.max(active_seconds)) | is_partly_null).alias(
            "conflicting"
        ),
    )
    snapshot_stats = per_user.groupBy(*snapshot_keys).agg(
        F.sum("rows").alias("row_count"),
        F.count("event_user").alias("user_count"),
        F.count_if(F.col("conflicting") & F.isnotnull("event_user")).alias(
            "conflicting_users"
        ),
    )

    expected = slice_grid(
        snapshots.select("app_short").distinct(), extended_range
    ).toDF(*snapshot_keys)
    app_window = Window.partitionBy("app_short").orderBy("snapshot_date")
    prior_counts = F.collect_list("user_count").over(
        app_window.rowsBetween(-_BASELINE_DAYS, -1)
    )
    return (
        expected.join(snapshot_stats, snapshot_keys, "left")
        .fillna(0)
        .withColumn(
            "usual_users", F.get(F.sort_array(prior_counts), _BASELINE_DAYS // 2)
        )
        .withColumn("volume_drop", 2 * F.col("user_count") < F.col("usual_users"))
        .filter(date_range.holds(F.col("snapshot_date")))
    )
