"""Decimal arithmetic for monetary amounts.

Amounts are cast to decimal when purchases are read and stay decimal in all aggregations and stored
state. With floating point, a fully refunded purchase can sum to slightly above zero depending on
row order, so the user would count as a payer. Only final results are cast back to double.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Storage type for sums of decimal amounts.
DECIMAL_SUM_TYPE = "decimal(38, 6)"


def null_to_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount))


def sparse_sum(df: DataFrame, amount: Column | str) -> Column:
    """Sum a column of ``df``. Equivalent to ``sum``, but faster for mostly null decimals.

    Spark deserializes and reserializes a wide decimal aggregation buffer for every row, even for
    nulls. To avoid this, whole dollars and micros are summed as two separate integers.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    if df.select(amount).schema[0].dataType != DecimalType(38, 6):
        return F.sum(amount)
    dollars = amount.cast("long")
    micros = ((amount - dollars) * 1_000_000).cast("long")
    return (F.sum(dollars) + F.sum(micros) * Decimal("0.000001")).cast(DECIMAL_SUM_TYPE)


def exact(amount: Column) -> Column:
    """Cast an amount to a decimal with scale 6, which Spark preserves in sums and multiples.

    Returns null for NaN, infinities and amounts of a trillion dollars or more.
    """
    return amount.try_cast("decimal(18, 6)")


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for display, division or model training."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
        if decimal_cols
        else df
    )


def returns_doubles(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to cast the decimal columns in its result to double."""

    @wraps(query)
    def wrapper(*args, **kwargs) -> DataFrame:
        return decimals_to_doubles(query(*args, **kwargs))

    return wrapper
