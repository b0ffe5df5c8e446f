"""Data skew handling for hot keys, which have too many rows for a single task.

Placeholder user ids and reseller accounts can make up a third of a table. Operators that need a
key's rows in order use a single shuffle for ordinary keys, and a longer plan that partitions by
time for hot keys. Both plans return the same rows, so the choice only affects performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.sources.scratch import stage

HOT_KEY_SETTING = "spark.recohort.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 25_000

# Maximum rows per task when the task keeps per-row state in memory.
TASK_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses all cores and respects ``TASK_ROWS``. Triggers a count.

    AQE sizes partitions by compressed bytes, which are a poor estimate of aggregation state size.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(rows.count() / TASK_ROWS))


def spread(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is given; otherwise leave shuffling to Spark."""
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Partition by ``keys``, coalescing small partitions and splitting skewed ones.

    Falls back to a plain repartition when AQE is disabled, since Spark would ignore the hint.
    """
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", *keys) if aqe_enabled else rows.repartition(*keys)


@dataclass(frozen=True, eq=False)
class HotKeys:
    """A predicate that matches rows with hot keys. Falsy if there are no hot keys."""

    _test: Column | None = None

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> HotKeys:
        """Eagerly detect hot keys by counting rows per key, or by summing ``weight`` if given.

        Reads only the key columns, and shuffles one hash and one count per key and task.
        All hot key hashes are staged, with no limit, and the predicate joins against them.
        """
        key_hash = F.xxhash64(*keys).alias("_hot_digest")
        key_counts = rows.groupBy(key_hash).agg(F.sum(weight or F.lit(1)).alias("size"))
        hot_hashes = key_counts.filter(
            F.col("size") > hot_key_rows(rows.sparkSession)
        ).drop("size")
        hot_hashes = stage(hot_hashes, "hot_keys")
        if hot_hashes.isEmpty():
            return cls()
        outer_hash = F.xxhash64(*[F.col(key).outer() for key in keys])
        return cls(hot_hashes.filter(F.col("_hot_digest") == outer_hash).exists())

    @classmethod
    def every_key(cls) -> HotKeys:
        return cls(F.lit(True))

    def __bool__(self) -> bool:
        return self._test is not None

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.test | other.test) if self and other else self or other

    @property
    def test(self) -> Column:
        """True for hot key rows and false otherwise. Works on any DataFrame with the key columns."""
        return self._test if self else F.lit(False)

    def route(
        self,
        rows: DataFrame,
        *,
        hot: Transform,
        ordinary: Transform = lambda rows: rows,
    ) -> DataFrame:
        """Apply ``hot`` to hot key rows and ``ordinary`` to the rest, then union the results."""
        if not self:
            return ordinary(rows)
        return ordinary(rows.filter(~self.test)).unionByName(
            hot(rows.filter(self.test))
        )
