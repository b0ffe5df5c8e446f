"""Catalog helpers for views, typed tables and bucketed tables that consumers query by name.

Tables are external and each is created at a new location, so recreating a table only updates the
catalog entry and never deletes files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from recohort.operators.skew import rebalance


def _drop_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table, so it is left alone"
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


@contextmanager
def temporary_name(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique name and drop the table or view with that name on exit.

    Data files are not deleted, so a DataFrame read from the table inside the block remains valid.
    """
    name = f"{prefix}_{uuid4().hex}"
    try:
        yield name
    finally:
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType == "VIEW"
        ):
            spark.sql("DROP VIEW IDENTIFIER(:name)", args={"name": name})
        _drop_table(spark, name)


def create_or_replace_view(
    spark: SparkSession, name: str, schema: StructType, folders: Sequence[str]
) -> None:
    """Atomically create or replace a view over the Parquet files in ``folders``."""

    def quote_identifier(identifier: str) -> str:
        return "`" + identifier.replace("`", "``") + "`"

    def build_select_list(value_expr: str) -> str:
        column_types = [
            (quote_identifier(field.name), field.dataType.simpleString())
            for field in schema
        ]
        return ", ".join(
            f"CAST({value_expr or column} AS {dtype}) AS {column}"
            for column, dtype in column_types
        )

    scans = [
        f"SELECT {build_select_list('')} FROM parquet.{quote_identifier(folder)}"
        for folder in folders
    ]
    query = (
        " UNION ALL ".join(scans) or f"SELECT {build_select_list('NULL')} WHERE false"
    )
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {'.'.join(map(quote_identifier, name.split('.')))} AS {query}"
    )


def create_typed_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str,
    varchar_lengths: Mapping[str, int] | None = None,
) -> None:
    """Drop and recreate an empty table under ``folder``, with optional VARCHAR length limits."""
    varchar_types = {
        column: VarcharType(length)
        for column, length in (varchar_lengths or {}).items()
    }
    fields = [
        StructField(field.name, varchar_types.get(field.name, field.dataType))
        for field in schema
    ]
    _drop_table(spark, name)
    spark.catalog.createTable(
        name, f"{folder}/{uuid4().hex}", "parquet", StructType(fields)
    )


def insert_by_position(df: DataFrame, name: str) -> None:
    """Insert rows into a table, matching columns by position and casting to the table's types.

    The insert fails if a value does not fit its column, except that trailing spaces beyond a
    VARCHAR column's length are trimmed.
    """
    target_schema = df.sparkSession.table(name).schema
    df.toDF(*target_schema.names).to(target_schema).write.insertInto(name)


def write_bucketed(
    df: DataFrame,
    name: str,
    folder: str,
    key: str,
    buckets: int | None,
    sort_by: Sequence[str],
) -> None:
    """Recreate a table bucketed by ``key``, so joins and aggregations on it avoid a shuffle.

    If ``buckets`` is not set, the session's shuffle partition count is used.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _drop_table(df.sparkSession, name)
    # Co-locate each bucket's rows so that a task writes one file instead of one per bucket.
    bucketed_df = df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))
    writer = rebalance(bucketed_df, "_bucket").drop("_bucket").write
    writer = writer.bucketBy(buckets, key).sortBy(*sort_by)
    writer.saveAsTable(name, format="parquet", path=f"{folder}/{uuid4().hex}")
