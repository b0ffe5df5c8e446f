"""Last-touch attribution: credit each purchase to its player's latest install or reinstall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import total
from recohort.functions.times import month_start
from recohort.insights.touches import TOUCH_COLUMNS, Touches
from recohort.operators.groups import first_per_group
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.operators.ordered import asof_join
from recohort.operators.skew import HotKeys
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS
from recohort.sources.scratch import stage


def _reinstall_touches(touches: Touches, purchases: DataFrame) -> DataFrame:
    """Return the player-level touches plus the latest hot user set touch as of each purchase."""
    if touches.loans is None:
        return touches.copied
    hot_purchases = splittable_join(
        purchases.select(*PLAYER_KEYS, "created"), touches.loans, PLAYER_KEYS
    )
    hot_touches = first_per_group(
        touches.lent, [*USER_KEYS, "touched_at"], ["media_source"]
    )
    latest = asof_join(
        hot_purchases,
        hot_touches,
        USER_KEYS,
        "created",
        TOUCH_COLUMNS,
        HotKeys.every_key(),
    )
    return union_by_name([touches.copied, latest.select(*PLAYER_KEYS, "match.*")])


def last_touch_revenue(
    touches: Touches, installs: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate all purchases by app, month, and the type and channel of the player's last touch.

    ``installs`` are install records with their channel. Timestamp ties are broken by preferring
    installs over reinstalls, then by channel name.
    """
    touches_by_type = {
        "install": installs.withColumnRenamed("install_datetime", "touched_at"),
        "reinstall": _reinstall_touches(touches, purchases),
    }
    dedup_keys = [*PLAYER_KEYS, "touched_at"]
    candidates = union_by_name(
        df.filter(known(*dedup_keys)).select(
            *PLAYER_KEYS, *TOUCH_COLUMNS, F.lit(touch_type).alias("touch_type")
        )
        for touch_type, df in touches_by_type.items()
    )
    deduplicated = stage(
        first_per_group(candidates, dedup_keys, ["touch_type", "media_source"]),
        "touches",
    )

    hot_keys = HotKeys.find(union_by_name([purchases, deduplicated]), PLAYER_KEYS)
    attributed = asof_join(
        purchases,
        deduplicated,
        PLAYER_KEYS,
        "created",
        [*TOUCH_COLUMNS, "touch_type"],
        hot_keys,
    )
    return attributed.groupBy(
        "app_short",
        month_start("created").alias("purchase_month"),
        F.coalesce("match.touch_type", F.lit("none")).alias("touch_type"),
        F.col("match.media_source").alias("media_source"),
    ).agg(F.count("*").alias("purchase_rows"), total("revenue_usd").alias("revenue"))
