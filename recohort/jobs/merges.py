"""Strategies for merging new rows into a stored table. Each writes only the affected keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.operators.joins import splittable_join, union_by_name
from recohort.sources.scratch import stage
from recohort.sources.table import Notes, Table


def find_new_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not already in the table."""
    existing_df = table.near(df)
    return splittable_join(
        df.distinct(), existing_df, df.columns, "anti", nulls_match=True
    )


def combine(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    notes: Notes | None = None,
) -> None:
    """For the keys in ``df``, apply ``reduce`` to the existing and new rows and upsert the result.

    ``reduce`` must accept its own output as input, and ``keys`` must be the table's key.
    """
    if table.is_empty():
        table.append(reduce(df), notes)
        return
    reduced_df = stage(reduce(df), "reduced")
    table.append(
        reduce(union_by_name([table.matching(reduced_df.select(*keys)), reduced_df])),
        notes,
    )


def upsert_totals(
    table: Table, df: DataFrame, keys: Sequence[str], notes: Notes | None = None
) -> None:
    """Add the non-key columns of ``df`` to the stored totals for each key."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    combine(table, df, keys, lambda partials: partials.groupBy(*keys).agg(*sums), notes)
