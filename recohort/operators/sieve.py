"""Bloom filtering to drop rows with no join match before they are shuffled.

A size-bounded Bloom filter is built from one side's join keys and applied to the other side's scan.
It allows false positives but no false negatives, so the join result is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.operators.skew import hot_key_rows
from recohort.sources.scratch import stage

# Maximum number of 64-bit words to broadcast, one per row. More keys raise the false positive rate.
MAX_WORDS = 2**21
_KEYS_PER_WORD = 6


def _bit_positions(keys: Sequence[str]) -> list[Column]:
    return [
        F.shiftright(F.xxhash64(*keys), shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]


class BloomFilter:
    """A Bloom filter built eagerly from the key columns of a DataFrame.

    ``size`` is the row count of whichever side of the join is cheap to count, and defaults to
    ``rows.count()``. If it is small enough for a single task, no filter is built and all rows pass.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size: int | None = None
    ) -> None:
        size = rows.count() if size is None else size
        self._keys = keys
        self._length = min(size // _KEYS_PER_WORD + 1, MAX_WORDS)
        self._words = None
        if size > hot_key_rows(rows.sparkSession):
            one = F.lit(1).cast("long")
            masks = [
                F.call_function("shiftleft", one, pos) for pos in _bit_positions(keys)
            ]
            words = rows.groupBy(self._word(keys).alias("_word"))
            words = words.agg(
                F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("_bits")
            )
            self._words = stage(words, "sieve")

    def sift(self, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Keep rows whose key may be in the filter. ``keys`` overrides the key column names."""
        if self._words is None:
            return rows
        keys = keys or self._keys
        bit_checks = [F.bit_get("_bits", pos) == 1 for pos in _bit_positions(keys)]
        join_conditions = [self._word(keys) == F.col("_word"), *bit_checks]
        return rows.join(F.broadcast(self._words), join_conditions, "semi")

    def _word(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self._length))
