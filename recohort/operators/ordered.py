"""Skew-aware operators on time-ordered rows: lead values, running aggregates and as-of joins.

A window sends all rows of a key to one task, so a plain window is used only for non-hot keys. Hot
keys are split into hourly buckets that are processed in parallel, and only one summary row per hour
is shuffled to a single task. ``with_lead`` further splits hours into seconds, and
``with_running_aggregates`` pre-aggregates tied rows.

Every operator takes the ``hot`` keys as an argument, so the caller can detect them on whichever
DataFrame is cheapest to count. When there are hot keys, the input is read more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.times import hour_number, second_number
from recohort.operators.groups import nulls_last
from recohort.operators.joins import (
    known,
    never_broadcast,
    splittable_join,
    union_by_name,
)
from recohort.operators.skew import HotKeys


class RunningAggregate(NamedTuple):
    """An aggregate function that ignores nulls, and a function to merge two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = RunningAggregate(F.max, F.greatest)
MIN = RunningAggregate(F.min, F.least)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_columns: Mapping[str, str],
    hot: HotKeys,
) -> DataFrame:
    """Add values from each key's next row, or null on its last row. Null keys are grouped together.

    ``order_by`` must start with a timestamp column. ``lead_columns`` maps output names to source
    columns.
    """
    sort_order = nulls_last(*order_by)

    def lead_by_key(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_order)
        return subset.withColumns(
            {name: F.lead(source).over(window) for name, source in lead_columns.items()}
        )

    def lead_by_bucket(subset: DataFrame) -> DataFrame:
        values = F.struct(
            *[F.col(source).alias(name) for name, source in lead_columns.items()]
        )
        per_second_window = Window.partitionBy(*keys, "_second").orderBy(*sort_order)
        buckets = {
            "_second": second_number(order_by[0]),
            "_hour": hour_number(order_by[0]),
        }
        result = subset.withColumns(buckets).withColumns(
            {
                "_next": F.lead(values).over(per_second_window),
                "_head": F.first(values).over(per_second_window),
            }
        )
        # Resolve bucket boundaries using only the last row of each second within an hour, then the
        # last row of each hour across hours. All other rows stay partitioned by second.
        is_last = F.isnull("_next")
        for parent_bucket in ["_hour"], []:
            boundary_window = Window.partitionBy(
                *keys, *parent_bucket, "_is_last", "_stays"
            )
            boundary_window = boundary_window.orderBy(*nulls_last("_second"))
            next_values = F.coalesce("_next", F.lead("_head").over(boundary_window))
            partition_columns = {
                "_is_last": is_last,
                "_stays": F.when(~is_last, F.col("_second")),
            }
            result = result.withColumns(partition_columns).withColumns(
                {"_next": next_values, "_head": F.first("_head").over(boundary_window)}
            )
        return result.select(*subset.columns, "_next.*")

    return hot.route(df, ordinary=lead_by_key, hot=lead_by_bucket)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    hot: HotKeys,
    backward: bool = False,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per key.

    ``order_by`` must start with a timestamp column. The window frame includes the current row and
    its ties, and ``backward`` reverses the order. Rows with a null key or ordering column get a
    null result, and their input values must also be null.
    """
    direction = F.desc if backward else F.asc
    window_columns = [*keys, *order_by]

    def aggregate_over_window(subset: DataFrame, *bucket_columns: str) -> DataFrame:
        window = Window.partitionBy(*keys, *bucket_columns).orderBy(
            *map(direction, order_by)
        )
        is_valid = known(*window_columns)
        return subset.withColumns(
            {
                name: F.when(is_valid, agg.aggregate(name).over(window))
                for name, agg in aggregates.items()
            }
        )

    def aggregate_by_hour(subset: DataFrame) -> DataFrame:
        partial_aggs = [
            agg.aggregate(name).alias(name) for name, agg in aggregates.items()
        ]
        bucketed = subset.withColumn("_hour", hour_number(order_by[0]))
        within_hour = aggregate_over_window(
            bucketed.groupBy(*keys, "_hour", *order_by).agg(*partial_aggs), "_hour"
        )

        hour_window = Window.partitionBy(*keys).orderBy(direction("_hour"))
        preceding_hours = hour_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [
            agg.aggregate(name).over(preceding_hours).alias(name)
            for name, agg in aggregates.items()
        ]
        carryover = bucketed.groupBy(*keys, "_hour").agg(*partial_aggs)
        carryover = carryover.select(
            *keys, "_hour", F.struct(*prefix_aggs).alias("_carried")
        )

        results = within_hour.join(carryover, [*keys, "_hour"]).withColumns(
            {
                name: agg.combine(F.col("_carried")[name], F.col(name))
                for name, agg in aggregates.items()
            }
        )
        results = never_broadcast(results.select(*window_columns, *aggregates))
        return splittable_join(
            subset.drop(*aggregates), results, window_columns, "left"
        )

    return hot.route(df, ordinary=aggregate_over_window, hot=aggregate_by_hour)


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time: str,
    candidate_order: Sequence[str],
    hot: HotKeys,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct with the latest candidate for each row's key at or before ``time``.

    With ``forward``, match the earliest candidate at or after ``time``. ``candidate_order`` lists
    the struct fields: the candidate's timestamp, then tie-breakers, where the greatest value wins
    (the least with ``forward``). Rows with no candidate, or a null key or time, are kept with a null
    match. The two sides are unioned and sorted together, which avoids a many-to-many join.
    """
    valid_candidates = candidates.filter(known(*keys, candidate_order[0])).select(
        *keys,
        F.col(candidate_order[0]).alias(time),
        F.struct(*candidate_order).alias("match"),
    )
    combined = union_by_name([df.withColumn("_asks", F.lit(True)), valid_candidates])
    aggregates = {"match": MIN if forward else MAX}
    matched = with_running_aggregates(
        combined, keys, [time], aggregates, hot, backward=forward
    ).filter("_asks")
    return matched.select(*df.columns, "match")
