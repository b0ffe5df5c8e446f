"""Joins and unions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def known(*columns: str) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Build an ``inner``, ``left``, ``semi`` or ``anti`` join that can split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Aggregating by the join keys
    just before or after the join silently disables this. Also joining on a hash of the keys gives
    the join its own partitioning. A small side is still broadcast as usual.
    """
    equal = F.equal_null if nulls_match else operator.eq
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values()),
        *[equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()],
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that will be joined with hot-key rows.

    Those rows may all be duplicates in one shuffle partition. A sort-merge join splits that
    partition, whereas switching to a broadcast join after the shuffle would read it in one task.
    """
    return df.hint("merge")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting. Use on the smaller side, if it has no hot keys."""
    return df.hint("shuffle_hash")


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``after`` with a ``row_change`` column: ``inserted``, ``updated`` or ``unchanged``.

    A row is inserted if its keys are new, and unchanged if ``before`` contains an identical row.
    """
    old_keys = before.select(*keys).distinct().withColumn("_old_key", F.lit(True))
    old_rows = before.distinct().withColumn("_old_row", F.lit(True))
    labelled = splittable_join(after, old_rows, after.columns, "left", nulls_match=True)
    labelled = splittable_join(labelled, old_keys, keys, "left", nulls_match=True)
    change_type = F.when(F.col("_old_row"), "unchanged").when(
        F.col("_old_key"), "updated"
    )
    return labelled.select(
        *after.columns, change_type.otherwise("inserted").alias("row_change")
    )
