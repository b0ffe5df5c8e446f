"""In-place rewrites of a stored table.

The new files are committed atomically before the old ones are deleted. An interruption at any point
leaves either the old table or the new one, and rerunning the rewrite completes it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from recohort.jobs.layouts import USER_LAYOUT
from recohort.plans.timeline import return_intervals
from recohort.sources.table import TableLayout, Notes, Table


def rewrite_and_swap(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    layout: TableLayout = TableLayout(),
    notes: Notes | None = None,
) -> None:
    """Overwrite the table with ``transform`` applied to its contents. The schema may change."""
    table.overwrite(transform(table.read()), layout, notes)
    table.free_replaced()


def compact_table(table: Table, layout: TableLayout) -> None:
    """Compact the table into a few evenly sized files without changing its rows."""
    rewrite_and_swap(table, lambda df: df, layout)


def add_switch_dates(
    table: Table, run_date: date, dedupe_first: bool = False, notes: Notes | None = None
) -> None:
    """Add the time of the user's next return to each stored record, replacing any existing value."""
    rewrite_and_swap(
        table,
        lambda records: return_intervals(records, run_date, dedupe_first),
        USER_LAYOUT,
        notes,
    )
