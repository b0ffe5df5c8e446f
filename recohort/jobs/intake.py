"""Validated ingestion of raw data. Every row is written to either the target or a quarantine table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from recohort.functions.labels import first_matching_label, is_blank
from recohort.functions.times import parse_time
from recohort.operators.joins import union_by_name
from recohort.plans.events import return_time_text
from recohort.settings import DayRange
from recohort.sources.catalog import create_typed_table, insert_by_position
from recohort.sources.schemas import (
    RETURN_COLUMNS,
    RETURN_RECORD_SCHEMA,
    TEXT,
    require_types_by_position,
)
from recohort.sources.table import TableLayout, Table

FEED_LAYOUT = TableLayout("month", sort_by=("feed", "app_short"))

# Maximum lengths, in characters, of the string columns of a return record.
RETURN_WIDTHS = {
    "app_short": 256,
    "user_id": 256,
    "country_code": 2,
    "media_source": 256,
}

_RECORD_WITH_SOURCE_SCHEMA = StructType(
    [StructField("source_table", TEXT), *RETURN_RECORD_SCHEMA]
)


def feed_rejection_reason(*time_cols: Column | str) -> Column:
    """Return a raw feed row's rejection reason, or null if valid. All ``time_cols`` must parse."""
    has_invalid_time = F.array_contains(
        F.array(*[parse_time(col).isNull() for col in time_cols]), True
    )
    return first_matching_label(
        {
            "no_app": F.isnull("app_short"),
            "no_user": is_blank(F.col("customer_user_id")),
            "bad_time": has_invalid_time,
        }
    )


def load_feeds(feed_df: DataFrame, target: Table, quarantine: Table) -> None:
    """Write valid feed rows with parsed timestamps, and quarantine the rest as is with a ``reason``.

    Both tables are partitioned by ``month``, and a rerun overwrites them.
    """
    checked_df = feed_df.withColumn(
        "reason", feed_rejection_reason("event_time", return_time_text())
    )
    casts = {
        name: F.col(name).try_cast("timestamp_ntz")
        for name in ("install_time", "event_time")
    }
    valid_df = checked_df.filter(F.isnull("reason")).drop("reason")
    target.overwrite(valid_df.withColumns(casts), FEED_LAYOUT)
    quarantine.overwrite(checked_df.filter(F.isnotnull("reason")), FEED_LAYOUT)
    for table in (target, quarantine):
        table.free_replaced()


def read_months(table: Table, days: DayRange) -> DataFrame:
    """Read the month partitions that overlap ``days``. Other partitions are pruned before listing."""
    return table.read([month.isoformat() for month in days.month_starts()])


def feed_load_summary(target: Table, quarantine: Table, days: DayRange) -> DataFrame:
    """Return the row count and event time range per feed, month and status across both tables."""
    valid_df = read_months(target, days).withColumn("status", F.lit("loaded"))
    rejected_df = read_months(quarantine, days).withColumns(
        {"status": F.col("reason"), "event_time": parse_time("event_time")}
    )
    group_keys = ["feed", "month", "status"]
    combined_df = union_by_name(
        df.select(*group_keys, "event_time") for df in (valid_df, rejected_df)
    )
    return combined_df.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def first_oversized_column() -> Column:
    """Return the name of the first column that exceeds its maximum length, ignoring trailing spaces."""
    return first_matching_label(
        {name: F.length(F.rtrim(name)) > n for name, n in RETURN_WIDTHS.items()}
    )


def load_typed_returns(
    sources: Mapping[str, DataFrame], target: str, location: str, quarantine: Table
) -> None:
    """Recreate the catalog table ``target`` with column length limits and insert by position.

    Rows that exceed a limit are quarantined, with the offending column as ``rejected_column``.
    """
    for name, df in sources.items():
        require_types_by_position(name, df.schema, RETURN_RECORD_SCHEMA)
    records = union_by_name(
        df.toDF(*RETURN_COLUMNS).select(F.lit(name).alias("source_table"), "*")
        for name, df in sources.items()
    )
    rejected_col = first_oversized_column()
    create_typed_table(
        quarantine.spark, target, _RECORD_WITH_SOURCE_SCHEMA, location, RETURN_WIDTHS
    )
    insert_by_position(records.filter(rejected_col.isNull()), target)
    oversized_df = records.filter(rejected_col.isNotNull()).withColumn(
        "rejected_column", rejected_col
    )
    quarantine.overwrite(oversized_df, TableLayout(cluster_by=["rejected_column"]))
    quarantine.free_replaced()
