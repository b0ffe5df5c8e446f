"""Linear multi-touch attribution: split each purchase equally among its player's recent reinstalls.

Two running sums avoid joining purchases to touches. The first counts the touches whose attribution
window is open at each purchase, which determines the credit per touch. The second accumulates that
credit, and each touch receives the difference between the totals at its window's end and start.

Both sums are partitioned by touch owner: either a player or a hot user set (see ``Touches``).
Purchases of a player mapped to a hot user set are processed under both owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.money import decimals_to_doubles, total
from recohort.insights.touches import TOUCH_COLUMNS, Touches
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.operators.ordered import (
    SUM,
    asof_join,
    with_running_aggregates,
    with_lead,
)
from recohort.operators.periods import Period, range_join
from recohort.operators.skew import HotKeys
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS
from recohort.sources.scratch import stage

_OWNER_KEY = ("owner", "app_short", "is_lender")

# Touch interval bounds sort before purchases with the same timestamp.
_ORDER_COLUMNS = ("at", "is_purchase")

# Maps each measure to the column marking whether a bound starts (1) or ends (-1) its accrual.
_MEASURES = {
    "assisted_purchases": "assisting",
    "purchase_credit": "opening",
    "revenue": "opening",
}


def multi_touch_revenue(
    touches: Touches, purchases: DataFrame, days: int = 365
) -> DataFrame:
    """Compute assisted purchases, purchase credit and attributed revenue per app and channel."""
    owner_touches = stage(_touches_by_owner(touches), "touches")
    owner_purchases = _purchases_by_owner(purchases, touches)
    hot_keys = HotKeys.find(union_by_name([owner_purchases, owner_touches]), _OWNER_KEY)

    intervals = stage(_touch_intervals(owner_touches, days, hot_keys), "touch_spans")
    bounds = _explode_interval_bounds(intervals)
    touch_counts = with_running_aggregates(
        union_by_name([bounds, owner_purchases]),
        _OWNER_KEY,
        _ORDER_COLUMNS,
        {"opening": SUM},
        hot_keys,
    )
    touch_counts = touch_counts.withColumnRenamed("opening", "touches").filter(
        "is_purchase AND touches > 0"
    )
    if touches.loans is not None:
        purchase_window = Window.partitionBy(*PLAYER_KEYS, "at")
        touch_counts = touch_counts.withColumn(
            "touches", F.sum("touches").over(purchase_window)
        )

    credit = _cumulative_credit_at_bounds(
        bounds, stage(_credit_per_touch(touch_counts), "shares"), hot_keys
    )
    if touches.loans is not None:
        credit = union_by_name(
            [
                credit,
                _duplicate_assist_corrections(
                    intervals, owner_purchases, touches.loans, hot_keys
                ),
            ]
        )
    channels = credit.groupBy("app_short", "media_source")
    channels = channels.agg(*[total(name).alias(name) for name in _MEASURES])
    return channels.filter(F.col("assisted_purchases") > 0)


def _with_owner(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {"owner": F.col(column), "is_lender": F.lit(column == "user_id")}
    )


def _touches_by_owner(touches: Touches) -> DataFrame:
    """Key touches by owner, deduplicated by time and channel across each player's owners."""
    owner_touches = _with_owner(touches.copied, "player_id")
    if touches.loans is not None:
        owner_touches = splittable_join(
            owner_touches, touches.loans, PLAYER_KEYS, "left"
        )
        owner_touches = splittable_join(
            owner_touches,
            touches.lent,
            [*USER_KEYS, *TOUCH_COLUMNS],
            "anti",
            nulls_match=True,
        )
        owner_touches = union_by_name(
            [owner_touches, _with_owner(touches.lent, "user_id")]
        )
    return owner_touches.select(*_OWNER_KEY, *TOUCH_COLUMNS).distinct()


def _purchases_by_owner(purchases: DataFrame, touches: Touches) -> DataFrame:
    valid_purchases = purchases.filter(known(*PLAYER_KEYS, "created", "revenue_usd"))
    purchase_events = valid_purchases.withColumnRenamed("created", "at").withColumn(
        "is_purchase", F.lit(True)
    )
    if touches.loans is None:
        return _with_owner(
            purchase_events.withColumn("purchase_rows", F.lit(1)), "player_id"
        )
    # Aggregate to one row per player and timestamp so touch counts can be summed over both owners.
    totals = purchase_events.groupBy(*PLAYER_KEYS, *_ORDER_COLUMNS).agg(
        F.count("*").alias("purchase_rows"), F.sum("revenue_usd").alias("revenue_usd")
    )
    hot_purchases = _with_owner(
        splittable_join(totals, touches.loans, PLAYER_KEYS), "user_id"
    )
    return stage(
        union_by_name(
            [_with_owner(totals, "player_id"), hot_purchases.drop("user_id")]
        ),
        "purchases",
    )


def _touch_intervals(
    owner_touches: DataFrame, days: int, hot_keys: HotKeys
) -> DataFrame:
    """Add the end of each touch's attribution window and the end of its assist interval.

    A channel gets only one assist per purchase, so its next touch ends the assist interval early.
    """
    channel_keys = [*_OWNER_KEY, "media_source"]
    with_next = with_lead(
        owner_touches, channel_keys, ["touched_at"], {"next_at": "touched_at"}, hot_keys
    )
    window_end = Period.following("touched_at", days).end
    assist_end = F.least("next_at", window_end)
    return with_next.select(
        *owner_touches.columns,
        window_end.alias("closes"),
        assist_end.alias("hands_over"),
    )


def _explode_interval_bounds(intervals: DataFrame) -> DataFrame:
    def make_bound(time_column: str, open_delta: int, assist_delta: int) -> Column:
        deltas = F.lit(open_delta).alias("opening"), F.lit(assist_delta).alias(
            "assisting"
        )
        return F.struct(
            F.col(time_column).alias("at"), F.lit(False).alias("is_purchase"), *deltas
        )

    bounds = F.array(
        make_bound("touched_at", 1, 1),
        make_bound("hands_over", 0, -1),
        make_bound("closes", -1, 0),
    )
    return intervals.select(*_OWNER_KEY, "media_source", F.inline(bounds))


def _credit_per_touch(touch_counts: DataFrame) -> DataFrame:
    """Compute the credit that each purchase contributes to a single open touch."""
    return decimals_to_doubles(touch_counts).select(
        *_OWNER_KEY,
        *_ORDER_COLUMNS,
        F.col("purchase_rows").alias("assisted_purchases"),
        (F.col("purchase_rows") / F.col("touches")).alias("purchase_credit"),
        (F.col("revenue_usd") / F.col("touches")).alias("revenue"),
    )


def _cumulative_credit_at_bounds(
    bounds: DataFrame, touch_credit: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the cumulative credit at each bound, negated at interval starts."""
    running_totals = with_running_aggregates(
        union_by_name([bounds, touch_credit]),
        _OWNER_KEY,
        _ORDER_COLUMNS,
        dict.fromkeys(_MEASURES, SUM),
        hot_keys,
    )
    signed_totals = {
        name: -F.col(delta_column) * F.col(name)
        for name, delta_column in _MEASURES.items()
    }
    return running_totals.filter("NOT is_purchase").withColumns(signed_totals)


def _duplicate_assist_corrections(
    intervals: DataFrame,
    owner_purchases: DataFrame,
    hot_user_sets: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Subtract the double-counted assist when a channel has an open touch under both owners."""
    intervals = intervals.withColumn("channel", F.struct("media_source"))
    hot_purchases = splittable_join(
        owner_purchases.filter("NOT is_lender"), hot_user_sets, PLAYER_KEYS
    )
    assist_period = Period(F.col("touched_at"), F.col("hands_over"))
    player_assists = range_join(
        intervals, hot_purchases, _OWNER_KEY, assist_period, "at", hot_keys
    )
    hot_matches = asof_join(
        player_assists.select(*USER_KEYS, "channel", "at", "purchase_rows"),
        intervals.filter("is_lender").withColumnRenamed("owner", "user_id"),
        keys=[*USER_KEYS, "channel"],
        time="at",
        candidate_order=["touched_at", "hands_over"],
        hot=HotKeys.every_key(),
    )
    return hot_matches.filter(F.col("at") < F.col("match.hands_over")).select(
        "app_short",
        "channel.media_source",
        (-F.col("purchase_rows")).alias("assisted_purchases"),
    )
