"""Approximate distinct user counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import total
from recohort.functions.times import day_key, month_start
from recohort.operators.joins import known
from recohort.plans.events import usable_events
from recohort.plans.report import counts_as_install, payer_conditions
from recohort.sources.schemas import REVENUE_COLUMNS, SLICE_KEYS
from recohort.sources.scratch import stage
from recohort.sources.table import TableLayout, Table

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_BITS = 14
# A theta sketch is exact up to 2^16 users, and has a standard error of 0.4% above that.
_THETA_BITS = 16


def _user_hash(condition: Column) -> Column:
    """Hash the user id where ``condition`` is true. A sketch of raw strings would skip the empty id."""
    return F.when(condition & known("user_id"), F.xxhash64("user_id"))


def _user_hll_sketch(condition: Column) -> Column:
    return F.hll_sketch_agg(_user_hash(condition), _HLL_BITS)


def store_daily_summaries(events: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with the event count and an HLL sketch of users per app and day."""
    summaries = usable_events(events).groupBy(*SLICE_KEYS)
    summaries = summaries.agg(
        F.count("*").alias("event_count"), _user_hll_sketch(F.lit(True)).alias("users")
    )
    table.overwrite(summaries, TableLayout(sort_by=SLICE_KEYS))


def returning_users_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up event counts and approximate distinct users per app by month, year and ``all`` time."""
    event_count = F.sum("event_count").alias("event_count")
    merged_sketch = F.hll_union_agg("users")
    month = F.substring(day_key("install_date"), 1, len("yyyy-MM")).alias("month")
    monthly_summaries = summaries.groupBy("app_short", month).agg(
        event_count, merged_sketch.alias("users")
    )
    periods = F.array("month", F.substring("month", 1, len("yyyy")), F.lit("all"))
    return (
        monthly_summaries.withColumn("period", F.explode(periods))
        .groupBy("app_short", "period")
        .agg(event_count, F.hll_sketch_estimate(merged_sketch).alias("approx_users"))
    )


def cohort_payers(ledger: DataFrame) -> DataFrame:
    """Estimate installers and payers per app, month and type, with exact row counts and revenue."""
    conditions = {"installs": counts_as_install(), **payer_conditions(REVENUE_COLUMNS)}
    month = month_start("install_date").alias("install_month")
    return ledger.groupBy("app_short", month, "reinstall_type").agg(
        F.count("*").alias("ledger_rows"),
        total("revenue_all").alias("revenue_all"),
        *[
            F.hll_sketch_estimate(_user_hll_sketch(condition)).alias(name)
            for name, condition in conditions.items()
        ],
    )


def channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience, union and intersection sizes for every pair of channels.

    Events are scanned once to build one sketch per channel. Only the sketches are paired, using a
    blocked cross join with at least as many block pairs as shuffle partitions.
    """
    audience_sketch = F.theta_sketch_agg(_user_hash(F.lit(True)), _THETA_BITS).alias(
        "audience"
    )
    channels = (
        usable_events(events).filter(known("media_source")).groupBy("media_source")
    )
    channels = stage(channels.agg(audience_sketch), "audiences")
    num_blocks = (
        math.isqrt(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return channels.select(
            F.col("media_source").alias(f"channel_{suffix}"),
            F.col("audience").alias(suffix),
            F.pmod(F.hash("media_source"), F.lit(num_blocks)).alias(f"block_{suffix}"),
            F.explode(F.lit(list(range(num_blocks)))).alias(f"block_{other_suffix}"),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a"), ["block_a", "block_b"]
    )
    sketches = {
        "users_a": F.col("a"),
        "users_b": F.col("b"),
        "users_either": F.theta_union("a", "b", _THETA_BITS),
        "users_both": F.theta_intersection("a", "b"),
    }
    return pairs.filter(F.col("channel_a") < F.col("channel_b")).select(
        "channel_a",
        "channel_b",
        *[
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ],
    )
