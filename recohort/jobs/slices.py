"""Load the normal reinstalls table by (app, day) slice.

Each load is one Spark job and one commit, regardless of the number of slices. On failure, the error
propagates to the caller, the table is unchanged, and the call is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.jobs.layouts import SLICE_LAYOUT
from recohort.operators.groups import first_per_group
from recohort.operators.joins import splittable_join, union_by_name
from recohort.plans import reinstalls
from recohort.plans.coverage import SliceFilter, missing_slices, planned_slices
from recohort.plans.dataset import Dataset
from recohort.plans.events import first_event_per_day
from recohort.settings import DayRange
from recohort.sources.projects import read_project_snapshots
from recohort.sources.registry import resolve_apps
from recohort.sources.schemas import RETURN_RECORD_SCHEMA, SLICE_KEYS, USER_DAY_KEYS
from recohort.sources.scratch import stage
from recohort.sources.table import Notes, Table


class WriteMode(StrEnum):
    """``append`` adds rows to a slice. ``replace`` overwrites it, even if there are no new rows."""

    APPEND = "append"
    REPLACE = "replace"


def write_slices(
    df: DataFrame,
    table: Table,
    slices: DataFrame,
    mode: WriteMode,
    notes: Notes | None = None,
) -> None:
    """Write rows to the given slices, creating the table if needed. Other slices are unchanged."""
    table.create(RETURN_RECORD_SCHEMA, SLICE_LAYOUT)
    if WriteMode(mode) is WriteMode.APPEND:
        table.append(df, notes)
    else:
        table.upsert(df, slices.select(*SLICE_KEYS), notes)
    table.free_replaced()


def backfill(
    data: Dataset,
    table: Table,
    apps: Sequence[str],
    days: DayRange,
    mode: WriteMode = WriteMode.REPLACE,
    projects_dir: str | None = None,
) -> None:
    """Load every slice for the given apps and days. Fails if an app is not in the registry.

    ``projects_dir`` holds one snapshot table per project, to read instead of the combined table.
    """
    resolve_apps(data.registry, apps)
    if projects_dir:
        snapshots = read_project_snapshots(projects_dir, data.registry, apps)
    else:
        snapshots = data.snapshots
    reinstalls_df = reinstalls.normal_reinstalls(data.events, snapshots, apps, days)
    data.inputs.check_opened()
    write_slices(reinstalls_df, table, planned_slices(data.spark, apps, days), mode)


def load_slices(
    data: Dataset,
    table: Table,
    slices: DataFrame,
    mode: WriteMode,
    notes: Notes | None = None,
) -> None:
    """Load any set of slices, given as rows of ``app_short`` and ``install_date``.

    Only the matching feed months and snapshot days are read.
    """
    slice_filter = SliceFilter(slices, data.settings.apps)
    if not slice_filter:
        return
    events = reinstalls.filter_matching_month(slice_filter.feed_rows(data.events))
    activity = reinstalls.snapshot_activity(slice_filter.snapshots(data.snapshots))
    data.inputs.check_opened()
    events, activity = (
        splittable_join(df, slices, SLICE_KEYS, "semi") for df in (events, activity)
    )
    reinstalls_df = reinstalls.join_activity_snapshot(
        first_event_per_day(events), activity
    )
    write_slices(reinstalls_df, table, slices, mode, notes)


def repair_missing_slices(
    data: Dataset,
    table: Table,
    planned_df: DataFrame | None = None,
    notes: Notes | None = None,
) -> DataFrame:
    """Load and return the slices that are missing from the table.

    These slices have no stored rows, so new rows are appended without rewriting existing files.
    """
    missing_df = stage(missing_slices(table.read(), planned_df), "missing_slices")
    load_slices(data, table, missing_df, WriteMode.APPEND, notes)
    return missing_df


def merge_events(
    data: Dataset, table: Table, events: DataFrame, notes: Notes | None = None
) -> None:
    """Upsert late-arriving feed events for days that were already loaded.

    An event that sorts before the stored event for its user and day replaces that day's rows. Ties
    keep the stored event, so the merge is idempotent.
    """
    apps = data.settings.apps
    order_cols = ["install_time", "media_source", "country_code"]
    table.create(RETURN_RECORD_SCHEMA, SLICE_LAYOUT)
    in_scope_df = reinstalls.backfill_events(events, apps, data.settings.backfill_days)
    incoming_df = stage(in_scope_df.select(*USER_DAY_KEYS, *order_cols), "arrivals")
    slice_filter = SliceFilter(incoming_df, apps)
    if not slice_filter:
        return
    existing_df = table.matching(incoming_df.select(*USER_DAY_KEYS)).select(
        incoming_df.columns
    )
    candidates_df = union_by_name(
        [existing_df, incoming_df.withColumn("new", F.lit(True))]
    ).fillna({"new": False})
    new_first_events = first_per_group(
        candidates_df, USER_DAY_KEYS, [*order_cols, "new"]
    ).filter("new")
    activity = reinstalls.snapshot_activity(slice_filter.snapshots(data.snapshots))
    updates_df = stage(
        reinstalls.join_activity_snapshot(new_first_events, activity), "new_winners"
    )
    table.upsert(updates_df, updates_df.select(*USER_DAY_KEYS), notes)
    table.free_replaced(keep_versions=2)
