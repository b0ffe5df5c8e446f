"""Point-in-interval range joins and aggregations over timestamped rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.times import day_of, next_instant, day_start, month_start
from recohort.operators.joins import (
    known,
    never_broadcast,
    splittable_join,
    union_by_name,
)
from recohort.operators.ordered import SUM, with_running_aggregates
from recohort.operators.skew import HotKeys


class Period(NamedTuple):
    """A half-open time interval ``[start, end)``. It is empty if either bound is null."""

    start: Column
    end: Column

    @classmethod
    def through(cls, start: Column, last: Column) -> Period:
        """Create a period from ``start`` to ``last``, both inclusive."""
        return cls(start, next_instant(last))

    @classmethod
    def following(cls, start: str, days: int) -> Period:
        """Create a period from ``start`` to the end of the calendar day ``days`` days later."""
        return cls(F.col(start), day_start(start, days + 1))

    @classmethod
    def around(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that covers all the given periods."""
        starts, ends = zip(*periods)
        return cls(F.array_min(F.array(*starts)), F.array_max(F.array(*ends)))

    def holds(self, timestamp: Column) -> Column:
        return (timestamp >= self.start) & (timestamp < self.end)


def range_join(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    period: Period,
    at: str,
    hot: HotKeys,
) -> DataFrame:
    """Join spans to points on ``keys`` where the timestamp ``at`` falls within the span's period.

    Hot keys add the day to the join key. Each span looks up, by month, the days on which its key
    has points. This distributes a hot key across tasks and compares each point only with the spans
    that overlap its day.
    """

    def join_directly(spans_df: DataFrame) -> DataFrame:
        return spans_df.join(points.filter(~hot.test), list(keys))

    def join_by_day(spans_df: DataFrame) -> DataFrame:
        hot_points = points.filter(hot.test).withColumn("_day", day_of(at))
        months = hot_points.groupBy(*keys, month_start(at).alias("_month"))
        months = splittable_join(
            spans_df, months.agg(F.collect_set("_day").alias("_day")), keys
        )
        months = months.filter(
            F.col("_month").between(month_start("_start"), day_of("_end"))
        )
        days = months.withColumn("_day", F.explode("_day")).drop("_month")
        span_days = days.filter(F.col("_day").between(day_of("_start"), day_of("_end")))
        return splittable_join(
            never_broadcast(span_days), hot_points, [*keys, "_day"]
        ).drop("_day")

    bounded = spans.withColumns({"_start": period.start, "_end": period.end})
    # Without the coalesce, Spark would infer a filter on the points from this predicate, which
    # would prevent reusing their shuffle in another join.
    in_period = F.coalesce(
        Period(F.col("_start"), F.col("_end")).holds(F.col(at)), F.lit(False)
    )
    return (
        hot.route(bounded, ordinary=join_directly, hot=join_by_day)
        .filter(in_period)
        .drop("_start", "_end")
    )


def period_totals(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    periods: Mapping[str, Period],
    at: str,
    amount: str,
    per: Sequence[str],
) -> DataFrame:
    """Sum the point amounts within each named period, grouped by the span columns ``per``.

    Intended for keys with many spans and many points. Each sum is the difference between the
    running totals at the period's bounds, so the cost scales with spans plus points rather than
    their product. Amounts must be decimals or integers, or the difference carries the rounding
    errors of all earlier rows. A period with no amounts yields null, and a group with only empty
    periods is omitted.
    """
    bounds = [
        F.struct(
            F.lit(name).alias("_period"),
            F.lit(is_end).alias("_is_end"),
            F.when(period.start < period.end, bound).alias("_at"),
        )
        for name, period in periods.items()
        for is_end, bound in ((False, period.start), (True, period.end))
    ]
    # A bound sorts before points with the same timestamp, so its running total excludes them.
    bound_rows = spans.select(
        "*", F.inline(F.array(*bounds)), F.lit(False).alias("_is_point")
    )
    point_rows = points.filter(known(amount)).select(
        *keys,
        F.col(at).alias("_at"),
        F.lit(True).alias("_is_point"),
        F.col(amount).alias("_amount"),
        F.lit(1).alias("_count"),
    )
    merged = union_by_name([bound_rows, point_rows]).filter(known(*keys, "_at"))
    aggs = {"_amount": SUM, "_count": SUM}
    running_totals = with_running_aggregates(
        merged, keys, ["_at", "_is_point"], aggs, HotKeys.every_key()
    )

    def compute_delta(period_name: str, column: str) -> Column:
        signed = F.when(F.col("_is_end"), F.col(column)).otherwise(-F.col(column))
        return F.sum(F.when(F.col("_period") == period_name, signed))

    sums = [
        F.when(compute_delta(name, "_count") > 0, compute_delta(name, "_amount")).alias(
            name
        )
        for name in periods
    ]
    return running_totals.filter(~F.col("_is_point")).groupBy(*per).agg(*sums)
