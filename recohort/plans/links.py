"""Identity links that map the user ids on returns to the player ids on purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.operators.joins import known, splittable_join
from recohort.sources.schemas import USER_KEYS

LINK_KEYS = ("user_id", "player_id", "app_short")


def link_rows(identities: DataFrame) -> DataFrame:
    """Return all identity rows, with columns renamed to match the other tables."""
    return identities.withColumnsRenamed({"id": "user_id", "app": "app_short"}).select(
        *LINK_KEYS
    )


def distinct_links(identities: DataFrame) -> DataFrame:
    """Return the distinct non-null user-to-player links per app, each with a ``weight`` of 1."""
    return (
        link_rows(identities)
        .filter(known(*LINK_KEYS))
        .distinct()
        .withColumn("weight", F.lit(1))
    )


def join_identity(df: DataFrame, links: DataFrame, match_app: bool = True) -> DataFrame:
    """Join rows to identity links on user id, and also on app if ``match_app`` is true."""
    if match_app:
        return splittable_join(df, links, USER_KEYS)
    return splittable_join(df, links.drop("app_short"), ["user_id"])
