"""Returning-user traffic metrics, computed directly from the event feeds.

Each analysis first deduplicates events to one row per user, app and day. That bounds a user's row
count by the number of days, so plain window functions are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.times import explode_date_range, month_start
from recohort.operators.groups import summarize_users
from recohort.plans.events import daily_returns, usable_events
from recohort.sources.schemas import USER_KEYS, USER_DAY_KEYS

TRAILING_DAYS = (1, 7, 30)


def paid_organic_mix(events: DataFrame) -> DataFrame:
    """Count paid and organic returns per app and month. Ties for a day's first event go to paid."""
    install_time = F.col("install_time")
    is_paid = F.min(F.when(F.col("traffic") == "paid", install_time)).eqNullSafe(
        F.min(install_time)
    )
    returns = usable_events(events).groupBy(*USER_DAY_KEYS).agg(is_paid.alias("paid"))
    monthly_mix = returns.groupBy(
        "app_short", month_start("install_date").alias("return_month")
    ).agg(
        F.count_if("paid").alias("paid_returns"),
        F.count_if(~F.col("paid")).alias("organic_returns"),
        (F.count_if("paid") / F.count("*")).alias("paid_share"),
    )
    app_window = Window.partitionBy("app_short").orderBy("return_month")
    is_consecutive = F.lag("return_month").over(app_window) == F.add_months(
        "return_month", -1
    )
    return monthly_mix.withColumn(
        "previous_share", F.when(is_consecutive, F.lag("paid_share").over(app_window))
    )


def cross_app_returns(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Count returns to one app that are followed by the same user's return to another.

    Each target return only covers the days since the user's previous return to that app, so a source
    return matches at most one target per app. The range join is binned by day range.
    """
    day = F.col("day")
    user_window = Window.partitionBy("user_id")
    previous_day = F.lag(day).over(Window.partitionBy(*USER_KEYS).orderBy(day))
    returns = (
        daily_returns(events)
        .select(*USER_KEYS, F.unix_date("install_date").alias("day"))
        .withColumn(
            "many_apps",
            F.min("app_short").over(user_window)
            != F.max("app_short").over(user_window),
        )
        .filter("many_apps")
    )

    def to_bin(epoch_day: Column) -> Column:
        return F.floor(epoch_day / (within_days + 1))

    sources = returns.select("user_id", F.col("app_short").alias("from_app"), day)
    sources = sources.withColumn("block", to_bin(day))
    targets = returns.select(
        "user_id",
        F.col("app_short").alias("to_app"),
        F.greatest(previous_day + 1, day - within_days).alias("since"),
        day.alias("until"),
    )
    since, until = F.col("since"), F.col("until")
    targets = targets.withColumn(
        "block", F.explode(F.sequence(to_bin(since), to_bin(until)))
    )
    matches = sources.join(targets, ["user_id", "block"]).filter(
        day.between(since, until) & (F.col("from_app") != F.col("to_app"))
    )
    sums = {
        "followed_returns": F.lit(1),
        "same_day_returns": (day == until).cast("int"),
    }
    app_pairs = summarize_users(
        matches, ["from_app", "to_app"], {"user_count": F.lit(True)}, sums
    )
    return app_pairs.select("from_app", "to_app", *sums, "user_count")


def rolling_returning_users(
    events: DataFrame, window_sizes: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count exact distinct returning users per app and day over each trailing window of days.

    A return counts until it leaves the window or the user's next return supersedes it. Each return
    therefore emits a +1 and a -1 delta, and the counts are running sums of those deltas.
    """
    day = F.col("install_date")
    count_columns = [f"users_{size}" for size in window_sizes]
    next_day = F.lead(day).over(Window.partitionBy(*USER_KEYS).orderBy(day))
    returns = daily_returns(events).withColumn("next_day", next_day)

    def make_delta(effective_day: Column, values: Sequence[int]) -> Column:
        fields = [
            F.lit(value).alias(name)
            for name, value in zip(count_columns, values, strict=True)
        ]
        return F.struct(effective_day.alias("day"), *fields)

    deltas = [make_delta(day, [1] * len(window_sizes))] + [
        make_delta(
            F.least(F.date_add(day, size), "next_day"),
            [-int(size == other) for other in window_sizes],
        )
        for size in window_sizes
    ]
    daily_deltas = returns.select("app_short", F.inline(F.array(*deltas))).groupBy(
        "app_short", "day"
    )
    daily_deltas = daily_deltas.agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )

    app_window = Window.partitionBy("app_short").orderBy("day")
    user_counts = daily_deltas.withColumns(
        {name: F.sum(name).over(app_window) for name in count_columns}
    )
    user_counts = user_counts.withColumn(
        "last_day", F.date_sub(F.lead("day").over(app_window), 1)
    )
    return user_counts.filter(F.col(f"users_{max(window_sizes)}") > 0).select(
        "app_short",
        explode_date_range(F.col("day"), F.col("last_day")).alias("report_date"),
        *count_columns,
    )
