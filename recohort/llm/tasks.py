"""Helpers for running NumPy code in Spark tasks and staging the results of large shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from recohort.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_and_clean_shuffle(df: DataFrame, name: str) -> DataFrame:
    """Stage a DataFrame in the shared folder and delete its shuffle files immediately.

    Spark would otherwise keep those files until the next garbage collection, so a chain of steps
    would need disk space for all its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _iter_values(column: pa.Array) -> Iterator:
    if pa.types.is_list(column.type):
        flat_values = column.values.to_numpy(zero_copy_only=False)
        return (
            flat_values[start:stop]
            for start, stop in pairwise(column.offsets.to_pylist())
        )
    return (value.as_py() for value in column)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` as a vectorized UDF that receives the input columns as Arrow arrays."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns), arrow_type)

    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and run it twice.
    return F.arrow_udf(process_batch, data_type).asNondeterministic()(*inputs)


def apply_row_udf(func: Callable, return_type: str, *inputs: Column | str) -> Column:
    """Apply ``func`` to the input columns row by row.

    Arrays are passed as NumPy arrays, empty if null. Structs are returned as tuples.
    """
    return apply_batch_udf(
        lambda *columns: list(map(func, *map(_iter_values, columns))),
        return_type,
        *inputs,
    )


def iter_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes`` bytes, without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // target_bytes)) + 1
    return starmap(slice, pairwise([0, *boundaries, len(texts)]))
