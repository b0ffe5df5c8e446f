"""Steps that read and write tables. Write steps return the table read back from scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recohort.jobs import rewrites, slices
from recohort.jobs.layouts import USER_LAYOUT
from recohort.plans.coverage import planned_slices
from recohort.plans.dataset import Dataset
from recohort.plans.events import filter_months
from recohort.settings import DEFAULTS, Settings
from recohort.sources import catalog
from recohort.sources.inputs import UPSTREAM_RETURNS
from recohort.sources.schemas import RETURN_RECORD_SCHEMA, STORED_REPORT_SCHEMA
from recohort.sources.scratch import scratch_path
from recohort.sources.table import Table


def scan_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the install columns of the users table using its declared schema."""
    return Dataset(spark, folder, settings).users.select(
        "app_short", "user_id", "install_datetime"
    )


def scan_month_partitions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the month partitions of the paid feed that the backfill needs."""
    data = Dataset(spark, folder, settings)
    return filter_months(data.inputs.table("paid_reinstalls"), settings.backfill_days)


def _load_into_typed_table(df: DataFrame, schema: StructType) -> DataFrame:
    spark = df.sparkSession
    with catalog.temporary_name(spark, "typed") as name:
        catalog.create_typed_table(spark, name, schema, scratch_path(spark, "typed"))
        catalog.insert_by_position(df, name)
        return spark.table(name)


def create_typed_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """A new catalog table with the schema of a return record, filled with the lost reinstalls."""
    data = Dataset(spark, folder, settings)
    return _load_into_typed_table(data.lost, RETURN_RECORD_SCHEMA)


def insert_from_query(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Insert the cohort report into a catalog table by position, downcasting its count columns."""
    return _load_into_typed_table(
        Dataset(spark, folder, settings).report, STORED_REPORT_SCHEMA
    )


def write_slices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the backfill slices to a new table."""
    data = Dataset(spark, folder, settings)
    df = data.normal
    table = Table.in_scratch(spark, "normal_reinstalls")
    planned = planned_slices(spark, settings.apps, settings.backfill_days)
    slices.write_slices(df, table, planned, slices.WriteMode.APPEND)
    return table.read()


def rewrite_and_swap(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a copy of the identity links, then deduplicate it in place with a count per link."""
    data = Dataset(spark, folder, settings)
    table = Table.in_scratch(spark, "identities")
    identities = data.identities
    table.overwrite(identities)
    rewrites.rewrite_and_swap(table, lambda df: df.groupBy(*df.columns).count())
    return table.read()


def write_clustered(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write hidden reinstalls to a catalog table bucketed by user and sorted by app and user."""
    data = Dataset(spark, folder, settings)
    df = data.inputs.table("hidden_reinstalls")
    path = scratch_path(spark, "hidden")
    with catalog.temporary_name(spark, "hidden") as name:
        catalog.write_bucketed(
            df, name, path, "user_id", buckets=None, sort_by=USER_LAYOUT.sort_by
        )
        return spark.table(name)


def compact_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each upstream return table to a single table, then compact it."""
    data = Dataset(spark, folder, settings)
    inputs = data.inputs
    table = Table.in_scratch(spark, "upstream_returns")
    table.create(RETURN_RECORD_SCHEMA)
    for name in UPSTREAM_RETURNS:
        table.append(inputs.table(name))
    rewrites.compact_table(table, USER_LAYOUT)
    return table.read()
