"""Episode timelines. An episode runs from a return to ``switch_date``, the user's next return to the app."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.times import day_of, hour_number, run_time, second_number
from recohort.operators.groups import (
    first_and_last_per_group,
    first_per_group,
    nulls_last,
)
from recohort.operators.joins import known, union_by_name
from recohort.operators.ordered import with_lead
from recohort.operators.skew import HotKeys
from recohort.sources.inputs import UPSTREAM_RETURNS
from recohort.sources.schemas import (
    RETURN_COLUMNS,
    RETURN_RECORD_SCHEMA,
    TIMELINE_SCHEMA,
    USER_KEYS,
    USER_DAY_KEYS,
    require_columns,
)

# Return types in order of precedence, used to break timestamp ties.
RETURN_TYPES = ("normal", "hidden", "lost", "re-engagement")

_TIEBREAKERS = ("media_source", "country_code", "last_active", "install_date")


def typed_returns(records: DataFrame, reinstall_type: str) -> DataFrame:
    """Validate and select the seven return columns and add their type, dropping any ``switch_date``."""
    require_columns(
        f"The {reinstall_type} source", records.schema, RETURN_RECORD_SCHEMA
    )
    return records.select(
        *RETURN_COLUMNS, F.lit(reinstall_type).alias("reinstall_type")
    )


def feed_returns(normal_returns: DataFrame, lost_returns: DataFrame) -> DataFrame:
    """Union the normal and lost returns from the feeds, tagged by type."""
    return union_by_name(
        [typed_returns(normal_returns, "normal"), typed_returns(lost_returns, "lost")]
    )


def upstream_returns(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """The typed hidden reinstalls and re-engagements; ``read`` gives a table or a stream."""
    return union_by_name(
        typed_returns(read_table(table), reinstall_type)
        for table, reinstall_type in UPSTREAM_RETURNS.items()
    )


def _episode_end_time(next_time: Column | str, run_date: date | None) -> Column:
    return F.coalesce(next_time, run_time(run_date))


def return_intervals(
    records: DataFrame, run_date: date | None, dedupe_first: bool = False
) -> DataFrame:
    """Add ``switch_date`` to every return record of one source, then deduplicate.

    Duplicate records therefore produce two rows, one of zero length, unless ``dedupe_first`` is set.
    """
    records = records.select(*RETURN_COLUMNS)
    timestamped = records.filter(known("install_time"))
    missing_time = records.filter(~known("install_time"))
    hot_keys = HotKeys.find(timestamped, USER_KEYS)
    if dedupe_first:
        timestamped = timestamped.distinct()
    else:
        # Two copies are enough: a third would only duplicate the zero-length row.
        timestamped = hot_keys.route(
            timestamped,
            hot=lambda df: first_per_group(
                df, RETURN_COLUMNS, ["install_time"], count=2
            ),
        )
    intervals = with_lead(
        timestamped,
        USER_KEYS,
        ["install_time", *_TIEBREAKERS],
        {"switch_date": "install_time"},
        hot_keys,
    )
    closed_intervals = intervals.withColumn(
        "switch_date", _episode_end_time("switch_date", run_date)
    ).distinct()
    return union_by_name(
        [
            closed_intervals,
            missing_time.distinct().withColumn("switch_date", run_time(run_date)),
        ]
    )


def _episode_order() -> list[Column | str]:
    precedence = F.array_position(F.lit(list(RETURN_TYPES)), F.col("reinstall_type"))
    return ["install_time", precedence, *_TIEBREAKERS]


def _with_sequence_columns(
    returns: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add ``position``, ``next_time`` and ``opens_day``, which flags the first row of each day."""
    sequence_window = Window.partitionBy(*partition_keys).orderBy(
        *nulls_last(*_episode_order())
    )
    sequenced = returns.withColumns(
        {
            "position": F.row_number().over(sequence_window),
            "next_time": F.lead("install_time").over(sequence_window),
        }
    )
    day_window = Window.partitionBy(*partition_keys, "install_date").orderBy("position")
    return sequenced.withColumn("opens_day", F.row_number().over(day_window) == 1)


def _select_boundary_rows(returns: DataFrame, time_bucket: Column) -> DataFrame:
    """Keep the first row of each ``install_date`` and the row after it, per user and time bucket."""
    partition_keys = [*USER_KEYS, "block"]
    sequenced = _with_sequence_columns(
        returns.withColumn("block", time_bucket), partition_keys
    )
    ends_episode = F.lag("opens_day").over(
        Window.partitionBy(*partition_keys).orderBy("position")
    )
    boundary_rows = sequenced.withColumn(
        "decides", F.col("opens_day") | ends_episode
    ).filter("decides")
    return boundary_rows.select(*returns.columns)


def _prune_hot_user_returns(returns: DataFrame) -> DataFrame:
    """Prune hot users' returns to episode boundaries, using progressively coarser time buckets.

    A few rows per day remain, and they produce the same timeline as the full input.
    """
    # Among rows with the same timestamp, only the first can start an episode. The last is kept to
    # show whether another row with that timestamp follows the starting row.
    returns = first_and_last_per_group(
        returns, [*USER_DAY_KEYS, "install_time"], _episode_order()
    )
    for bucket_fn in second_number, hour_number, day_of:
        returns = _select_boundary_rows(returns, bucket_fn("install_time"))
    return returns


def return_timeline(
    returns: DataFrame, run_date: date | None, dedupe_first: bool = False
) -> DataFrame:
    """Build one episode per app, user and ``install_date`` from the typed returns of all sources.

    An episode ends at the next return of any type, even one later dropped as a same-day duplicate,
    which leaves a gap until the next episode. With ``dedupe_first``, duplicates are dropped first,
    so a user's episodes are contiguous.
    """
    return close_open_ends(build_open_timeline(returns, dedupe_first), run_date)


def close_open_ends(timeline: DataFrame, run_date: date | None) -> DataFrame:
    return timeline.withColumn(
        "switch_date", _episode_end_time("switch_date", run_date)
    )


def build_open_timeline(returns: DataFrame, dedupe_first: bool = False) -> DataFrame:
    """Build a timeline independent of the run date: open episodes have a null ``switch_date``.

    A user's episodes in all apps share a partition, so writing them by user needs no extra shuffle.
    """
    if dedupe_first:
        returns = first_per_group(returns, USER_DAY_KEYS, _episode_order())
    else:
        returns = HotKeys.find(returns, USER_KEYS).route(
            returns, hot=_prune_hot_user_returns
        )
    episodes = _with_sequence_columns(returns.repartition("user_id"), USER_KEYS).filter(
        "opens_day"
    )
    return episodes.withColumnRenamed("next_time", "switch_date").select(
        TIMELINE_SCHEMA.names
    )
