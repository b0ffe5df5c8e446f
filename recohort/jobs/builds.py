"""The tables that are rebuilt as a whole: lost reinstalls, the timeline and the cohort report.

Apps, date ranges and the run date are those of the dataset's settings. A rerun replaces the table.
Nothing is published if an input that was read lacks a column.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from recohort.jobs.layouts import USER_LAYOUT
from recohort.plans.dataset import Dataset
from recohort.settings import today
from recohort.sources.schemas import (
    INPUT_SCHEMAS,
    REPORT_SCHEMA,
    REPORT_GROUP_KEYS,
    RETURN_RECORD_SCHEMA,
    STORED_REPORT_SCHEMA,
    TIMELINE_SCHEMA,
)
from recohort.sources.table import TableLayout, Notes, Table

REPORT_LAYOUT = TableLayout(sort_by=REPORT_GROUP_KEYS)

# The timeline is already clustered by user, so it only needs sorting.
TIMELINE_LAYOUT = TableLayout(sort_by=USER_LAYOUT.sort_by)


def with_stored_results(
    dataset: Dataset,
    normal: Table | None = None,
    lost: Table | None = None,
    timeline: Table | None = None,
) -> Dataset:
    """Update the dataset to reuse the given materialized tables. Raise if one does not exist."""
    for name, table in (
        ("staged_normal", normal),
        ("lost", lost),
        ("timeline", timeline),
    ):
        if table:
            setattr(dataset, name, table.read())
    return dataset


def _rebuild_table(
    dataset: Dataset,
    table: Table,
    df: DataFrame,
    layout: TableLayout,
    notes: Notes | None,
) -> None:
    dataset.inputs.check_opened()
    table.overwrite(df, layout, notes)
    table.free_replaced()


def build_lost_reinstalls(
    dataset: Dataset, table: Table, notes: Notes | None = None
) -> None:
    _rebuild_table(
        dataset, table, dataset.lost.to(RETURN_RECORD_SCHEMA), TableLayout(), notes
    )


def build_timeline(dataset: Dataset, table: Table, notes: Notes | None = None) -> None:
    _rebuild_table(
        dataset, table, dataset.timeline.to(TIMELINE_SCHEMA), TIMELINE_LAYOUT, notes
    )


def publish_report(dataset: Dataset, table: Table, notes: Notes | None = None) -> None:
    """Write the report with 32-bit counts. The job fails if a count overflows."""
    _rebuild_table(
        dataset, table, dataset.report.to(STORED_REPORT_SCHEMA), REPORT_LAYOUT, notes
    )


def publish_daily(
    dataset: Dataset,
    output_dir: str,
    timeline_name: str,
    report_name: str,
    run_date: date | None = None,
) -> None:
    """Publish the timeline and report for a run date (today by default) as two catalog tables.

    Each table is replaced atomically, so an interrupted run leaves both readable.
    """
    settings = replace(dataset.settings, run_date=run_date or today())
    dataset = Dataset(dataset.spark, dataset.inputs.folder, settings)
    dataset.inputs.check(*INPUT_SCHEMAS.keys() - {"app_registry"})
    timeline = Table(dataset.spark, f"{output_dir}/return_timeline", timeline_name)
    build_timeline(dataset, timeline)
    report = Table(dataset.spark, f"{output_dir}/cohort_report", report_name)
    publish_report(with_stored_results(dataset, timeline=timeline), report)


def read_report(table: Table) -> DataFrame:
    """Read a stored report, casting its counts back to 64 bits."""
    return table.read().to(REPORT_SCHEMA)
