"""Reinstall touches per player, used to attribute every purchase exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.operators.joins import splittable_join
from recohort.operators.skew import HotKeys
from recohort.plans.events import usable_events
from recohort.plans.links import LINK_KEYS
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS
from recohort.sources.scratch import stage

TOUCH_COLUMNS = ("touched_at", "media_source")


def _hot_user_sets(hot_links: DataFrame) -> DataFrame:
    """Identify each player's set of hot users by a 128-bit hash, without collecting the set."""
    hash_parts = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "user_id"))) for seed in (0, 1)
    ]
    return (
        hot_links.distinct()
        .groupBy(*PLAYER_KEYS)
        .agg(F.concat_ws("-", *hash_parts).alias("user_id"))
    )


class Touches:
    """Skew-aware mapping of each event to every player linked to its user.

    Events are normally joined to those players. For a hot user, such as a placeholder id with
    millions of events and players, that fan-out would be quadratic, so its players reference the
    events instead. Players linked to the same hot users share one *hot user set*, which holds the
    distinct events of all those users and has a surrogate key in ``user_id``.

    Attributes:
        copied: Player-level touches from non-hot users.
        loans: Mapping from player to hot user set ("lender"); None if there are no hot users.
        lent: Touches keyed by hot user set; None if there are no hot users.
    """

    def __init__(self, events: DataFrame, links: DataFrame) -> None:
        touch_events = usable_events(events).withColumnRenamed(
            "install_time", "touched_at"
        )
        user_touches = touch_events.select(*USER_KEYS, *TOUCH_COLUMNS)
        links = links.select(*LINK_KEYS)
        self.loans: DataFrame | None = None
        self.lent: DataFrame | None = None

        event_counts = events.groupBy(*USER_KEYS).count()
        if hot_keys := HotKeys.find(
            splittable_join(links, event_counts, USER_KEYS), USER_KEYS, weight="count"
        ):
            hot_links = links.filter(hot_keys.test)
            links = links.filter(~hot_keys.test)
            self.loans = stage(_hot_user_sets(hot_links), "loans")
            # All players of a set link to the same hot users, so any one of them gives its members.
            representatives = self.loans.groupBy(*USER_KEYS).agg(
                F.min("player_id").alias("player_id")
            )
            members = representatives.withColumnRenamed("user_id", "lender").join(
                hot_links, list(PLAYER_KEYS)
            )
            hot_touches = splittable_join(user_touches, members, USER_KEYS).withColumn(
                "user_id", F.col("lender")
            )
            self.lent = stage(
                hot_touches.select(*USER_KEYS, *TOUCH_COLUMNS).distinct(),
                "lent_touches",
            )
        self.copied = splittable_join(user_touches, links, USER_KEYS).select(
            *PLAYER_KEYS, *TOUCH_COLUMNS
        )
