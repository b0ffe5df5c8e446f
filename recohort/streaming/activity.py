"""Streaming job for activity snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.times import from_epoch_millis, from_epoch_seconds
from recohort.jobs.batches import apply_batch_idempotently
from recohort.jobs.layouts import upsert_layout
from recohort.jobs.merges import combine
from recohort.plans.snapshots import user_snapshots
from recohort.sources.schemas import USER_KEYS
from recohort.streaming.job import StreamJob


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest snapshot for each user, breaking ties by latest activity."""
    latest_state = F.max(F.struct("snapshot_time", "last_active")).alias("state")
    return (
        states.groupBy(*USER_KEYS)
        .agg(latest_state)
        .select("app_short", "user_id", "state.*")
    )


class LatestActivity(StreamJob):
    """Upsert each user's current state. An older snapshot never overwrites a newer one."""

    def source(self) -> DataFrame:
        return user_snapshots(self._stream("activity_snapshots")).select(
            "app_short",
            "user_id",
            from_epoch_seconds("hour").alias("snapshot_time"),
            from_epoch_millis("last_active").alias("last_active"),
        )

    def prepare(self, empty_df: DataFrame) -> None:
        self.table.create(empty_df.schema, upsert_layout(*USER_KEYS))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        apply_batch_idempotently(
            batch_id,
            (
                table,
                lambda metadata: combine(
                    table, batch_df, USER_KEYS, latest_states, metadata
                ),
            ),
        )
