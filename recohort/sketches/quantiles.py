"""Approximate quantiles. Each is an actual value from its group, with a rank error of at most 0.05%."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.times import days_between

_ACCURACY = 2_000


def _percentiles(column: Column, percents: Sequence[int]) -> list[Column]:
    """Build percentile columns such as ``p50``. They share one sketch, so they are monotonic."""
    quantiles = F.percentile_approx(
        column, [percent / 100 for percent in percents], _ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def absence_quantiles(timeline: DataFrame) -> DataFrame:
    """Estimate quantiles of days inactive per app and return type.

    Lost returns are excluded because their inactivity is assumed rather than observed.
    """
    days_away = days_between("last_active", "install_time")
    observed_returns = timeline.filter(
        (F.col("reinstall_type") != "lost") & days_away.isNotNull()
    )
    return observed_returns.groupBy("app_short", "reinstall_type").agg(
        F.count("*").alias("return_count"),
        F.min(days_away).alias("min_days"),
        F.max(days_away).alias("max_days"),
        *_percentiles(days_away, (25, 50, 75, 95)),
    )


def spend_quantiles(installs: DataFrame) -> DataFrame:
    """Estimate quantiles of paying installers' first-year spend, per app and acquisition channel."""
    spend = F.col("revenue_365").cast("double")
    by_channel = installs.filter(spend > 0).groupBy("app_short", "media_source")
    return by_channel.agg(
        F.count("*").alias("payer_count"),
        F.max(spend).alias("max_spend"),
        *_percentiles(spend, (50, 90, 99)),
    )
