"""Forecast daily returning users per app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recohort.functions.money import null_to_zero
from recohort.functions.times import days_between, explode_date_range
from recohort.plans.events import daily_returns
from recohort.settings import DayRange
from recohort.sources.schemas import SLICE_KEYS
from recohort.sources.scratch import stage

# Half-life, in days, of the exponentially decaying observation weights.
_HALF_LIFE = 60
# A prior equivalent to eight flat weeks shrinks the slope toward 0 to stabilize short histories.
_SLOPE_PRIOR = 56**3 / 12
# Pseudocount of users per weekday, which keeps seasonal factors near 1 for low-traffic apps.
_WEEKDAY_PRIOR = 20


def forecast_daily_returns(events: DataFrame, forecast_range: DayRange) -> DataFrame:
    """Return actual users, a seasonal naive baseline and a forecast for each app and day.

    The baseline repeats the last week before ``forecast_range``. The forecast is the app's linear
    trend times a day-of-week factor. Both components are fitted to all days before the range, with
    exponentially decaying weights.
    """
    day = F.col("install_date")
    users = F.col("users")
    offset = F.col("offset")
    daily_counts = (
        daily_returns(events).filter(day <= forecast_range.last).groupBy(*SLICE_KEYS)
    )
    daily_counts = stage(daily_counts.agg(F.count("*").alias("users")), "daily_counts")
    start_dates = (
        daily_counts.filter(day < forecast_range.first)
        .groupBy("app_short")
        .agg(F.min(day).alias("start"))
    )
    series = (
        start_dates.select(
            "app_short",
            explode_date_range(F.col("start"), F.lit(forecast_range.last)).alias(
                "install_date"
            ),
        )
        .join(daily_counts, list(SLICE_KEYS), "left")
        .withColumns(
            {
                "users": null_to_zero(users),
                "offset": days_between(F.lit(forecast_range.first), day),
            }
        )
    )

    app_window = Window.partitionBy("app_short")
    weekday_window = Window.partitionBy("app_short", F.dayofweek(day))

    def decayed_sum(value: Column | int, window: WindowSpec = app_window) -> Column:
        return F.sum(F.when(offset < 0, F.pow(2.0, offset / _HALF_LIFE)) * value).over(
            window
        )

    centred_offset = F.col("centred")
    series = series.withColumn("centred", offset - decayed_sum(offset) / decayed_sum(1))
    slope = decayed_sum(centred_offset * users) / (
        decayed_sum(centred_offset * centred_offset) + _SLOPE_PRIOR
    )
    level = F.greatest(
        decayed_sum(users) / decayed_sum(1) + slope * centred_offset, F.lit(0.0)
    )
    observed, expected = (
        null_to_zero(decayed_sum(value, weekday_window)) + _WEEKDAY_PRIOR
        for value in (users, F.col("level"))
    )
    last_week_users = F.max(F.when(offset.between(-7, -1), users)).over(weekday_window)
    return (
        series.withColumn("level", level)
        .select(
            "app_short",
            day.alias("forecast_date"),
            users.alias("actual_users"),
            null_to_zero(last_week_users).alias("naive_users"),
            (F.col("level") * observed / expected).alias("forecast_users"),
        )
        .filter(forecast_range.holds(F.col("forecast_date")))
    )
