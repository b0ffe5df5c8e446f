"""Group operations that reduce map-side, so no task receives all the rows of a hot key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.money import null_to_zero, sparse_sum


def nulls_last(*columns: Column | str) -> list[Column]:
    """Return ascending, nulls-last sort expressions, the project's standard tie-breaking order."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    with_ties: bool = False,
) -> DataFrame:
    """Return the first ``count`` rows of each group. Null keys are grouped together.

    Spark applies a ranking window's limit within each task before the shuffle, so each task
    shuffles only a few rows per group, regardless of group size.
    """
    rank_function = F.rank() if with_ties else F.row_number()
    rank = rank_function.over(Window.partitionBy(*keys).orderBy(*nulls_last(*order_by)))
    return (
        rows.withColumn("_place", rank).filter(F.col("_place") <= count).drop("_place")
    )


def first_and_last_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first and last row, sorting nulls last. Single-row groups yield one row."""
    sort_key = F.struct(
        *[field for column in order_by for field in (F.isnull(column), column)]
    )
    keyed_row = F.struct(sort_key, F.struct(*rows.columns).alias("row"))
    first_and_last = F.array(F.min(keyed_row)["row"], F.max(keyed_row)["row"])
    selected_rows = F.slice(first_and_last, 1, F.least(F.count("*"), F.lit(2)))
    return rows.groupBy(*keys).agg(selected_rows.alias("rows")).select(F.inline("rows"))


def summarize_users(
    rows: DataFrame,
    dimensions: Sequence[str],
    users: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Compute exact distinct user counts and sums per group, replacing null sums with 0.

    Each ``users`` entry counts the non-null ``user_id`` values with a row matching its condition.
    Pre-aggregating by group and user computes any number of these counts in one pass, whereas
    ``count_distinct`` would duplicate every row per count. This step is skipped for sums alone.
    """
    users, sums = users or {}, sums or {}
    if users:
        rows = rows.groupBy("user_id", *dimensions).agg(
            *[F.bool_or(condition).alias(name) for name, condition in users.items()],
            *[sparse_sum(rows, amount).alias(name) for name, amount in sums.items()],
        )
        sums = {name: name for name in sums}
    return rows.groupBy(*dimensions).agg(
        *[F.count(F.when(F.col(name), F.col("user_id"))).alias(name) for name in users],
        *[
            null_to_zero(sparse_sum(rows, amount)).alias(name)
            for name, amount in sums.items()
        ],
    )
