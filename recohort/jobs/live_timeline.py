"""Incremental updates to a stored timeline."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recohort.jobs.batches import apply_batch_idempotently
from recohort.jobs.layouts import USER_LAYOUT, upsert_layout
from recohort.plans.timeline import close_open_ends, build_open_timeline
from recohort.sources.schemas import TIMELINE_SCHEMA, USER_KEYS
from recohort.sources.scratch import stage
from recohort.sources.table import Notes, Table


class _OpenEndedTimeline(Table):
    """A timeline that stores open episodes with a null end, so a new run date rewrites no rows."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        run_date = self.notes.get("run_date")
        return close_open_ends(
            super().read(partitions), run_date and date.fromisoformat(run_date)
        )


class LiveTimeline:
    """A timeline stored in one directory with the full log of returns it is built from.

    The timeline alone is not enough to merge a late-arriving return: the same-day duplicates it
    dropped can still end the new episode. Episodes are therefore recomputed from the log, but only
    for the users in the batch.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.log = Table(spark, f"{base_dir}/returns")
        self.timeline = _OpenEndedTimeline(spark, f"{base_dir}/timeline")

    def merge(self, returns: DataFrame, batch_id: int, run_date: date) -> None:
        """Merge a batch of typed returns, using ``run_date`` as the end of open episodes."""
        self.log.create(returns.schema, USER_LAYOUT)
        self.timeline.create(TIMELINE_SCHEMA, upsert_layout(*USER_KEYS))
        apply_batch_idempotently(
            batch_id,
            (self.log, lambda notes: self.log.append(returns, notes)),
            (self.timeline, lambda notes: self._update(returns, run_date, notes)),
        )

    def _update(self, returns: DataFrame, run_date: date, notes: Notes) -> None:
        if self.timeline.is_empty():
            history = self.log.read()
        else:
            users = stage(returns.select(*USER_KEYS).distinct(), "users")
            history = stage(self.log.matching(users), "returns")
        self.timeline.append(
            build_open_timeline(history), {**notes, "run_date": run_date.isoformat()}
        )
