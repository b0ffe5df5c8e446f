"""Partitioning, clustering and sort order of the stored tables."""

from __future__ import annotations

from recohort.sources.table import TableLayout


def monthly_layout(date_col: str, *sort_by: str) -> TableLayout:
    """Partition by the month of a date or timestamp column, for tables that are updated by day."""
    return TableLayout(
        "in_month", f"trunc({date_col}, 'month')", sort_by=(date_col, *sort_by)
    )


def clustered_layout(key: str) -> TableLayout:
    """Cluster by ``key`` and sort by app and ``key``, for tables that are fully rebuilt."""
    return TableLayout(cluster_by=(key,), sort_by=("app_short", key))


def upsert_layout(*keys: str) -> TableLayout:
    """Return a layout for upserts by key: a write adds only the new rows of the changed keys."""
    return TableLayout(cluster_by=keys[:1], sort_by=keys, key=keys)


SLICE_LAYOUT = monthly_layout("install_date", "app_short", "user_id")
USER_LAYOUT = clustered_layout("user_id")
