"""Streaming jobs for the three reinstall feeds and the upstream return tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.labels import unmask_channel
from recohort.functions.times import month_start, parse_time
from recohort.jobs.batches import apply_batch_idempotently, get_last_batch_id
from recohort.jobs.intake import feed_rejection_reason
from recohort.jobs.layouts import SLICE_LAYOUT, monthly_layout, upsert_layout
from recohort.jobs.live_timeline import LiveTimeline
from recohort.jobs.merges import upsert_totals, find_new_rows
from recohort.jobs.slices import merge_events
from recohort.operators.joins import known, union_by_name
from recohort.plans.events import (
    feed_rows,
    filter_reattribution,
    reinstall_events,
    return_time_text,
)
from recohort.plans.timeline import upstream_returns
from recohort.sources.schemas import RETURN_RECORD_SCHEMA
from recohort.sources.scratch import stage
from recohort.sources.table import TableLayout, Notes, Table
from recohort.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Ingest valid reinstall events into one deduplicated table, partitioned by month.

    Events without an app, a user or a parseable timestamp are written to ``quarantine`` in raw
    form, with a rejection reason.
    """

    @cached_property
    def quarantine(self) -> Table:
        return self._open("quarantine")

    def source(self) -> DataFrame:
        df = filter_reattribution(feed_rows(self._stream))
        return df.withColumn("reason", feed_rejection_reason(return_time_text()))

    def prepare(self, empty_df: DataFrame) -> None:
        layout = TableLayout("return_month", sort_by=["install_time"])
        self.table.create(self._clean(empty_df).schema, layout)
        self.quarantine.create(empty_df.schema, TableLayout(cluster_by=["reason"]))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = self._clean(batch_df)
        rejected_df = batch_df.filter(known("reason"))
        apply_batch_idempotently(
            batch_id,
            (
                self.quarantine,
                lambda metadata: self.quarantine.append(rejected_df, metadata),
            ),
            (
                self.table,
                lambda metadata: self.table.append(
                    find_new_rows(self.table, valid_df), metadata
                ),
            ),
        )

    @staticmethod
    def _clean(df: DataFrame) -> DataFrame:
        install_time = parse_time(return_time_text())
        return df.filter(F.isnull("reason")).select(
            "feed",
            "app_short",
            F.col("customer_user_id").alias("user_id"),
            install_time.alias("install_time"),
            "country_code",
            "media_source",
            month_start(install_time).alias("return_month"),
        )


class NormalReinstalls(StreamJob):
    """Maintain normal reinstalls. A late event with an earlier time replaces that day's rows."""

    def source(self) -> DataFrame:
        events = reinstall_events(feed_rows(self._stream))
        return events.drop("feed", "traffic", "event_time")

    def prepare(self, empty_df: DataFrame) -> None:
        self.table.create(RETURN_RECORD_SCHEMA, SLICE_LAYOUT)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        data, table = self.data, self.table
        apply_batch_idempotently(
            batch_id,
            (table, lambda metadata: merge_events(data, table, batch_df, metadata)),
        )


class DailyReturns(StreamJob):
    """Maintain counts of events, paid events and exact distinct users per app, day and channel.

    The ``counted`` state table tracks the users already counted in each group.
    """

    _GROUP = ("app_short", "return_date", "media_source")

    @cached_property
    def counted(self) -> Table:
        return self._open("counted")

    def source(self) -> DataFrame:
        events = reinstall_events(feed_rows(self._stream))
        return events.filter(known("install_date")).select(
            "app_short",
            F.col("install_date").alias("return_date"),
            unmask_channel(F.col("media_source")).alias("media_source"),
            "user_id",
            "traffic",
        )

    def prepare(self, empty_df: DataFrame) -> None:
        counts = self._increments(empty_df, self._users(empty_df))
        self.table.create(counts.schema, upsert_layout(*self._GROUP))
        self.counted.create(self._users(empty_df).schema, monthly_layout("return_date"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the counts first: a replay only finds the same new users until they are stored.
        new_users = stage(
            find_new_rows(self.counted, self._users(batch_df)), "newcomers"
        )

        def upsert_counts(metadata: Notes) -> None:
            upsert_totals(
                self.table, self._increments(batch_df, new_users), self._GROUP, metadata
            )

        apply_batch_idempotently(
            batch_id,
            (self.table, upsert_counts),
            (self.counted, lambda metadata: self.counted.append(new_users, metadata)),
        )

    def _users(self, df: DataFrame) -> DataFrame:
        return df.filter(known("user_id")).select("user_id", *self._GROUP)

    def _increments(self, df: DataFrame, new_users: DataFrame) -> DataFrame:
        grouped = union_by_name([df.drop("user_id"), new_users]).groupBy(*self._GROUP)
        return grouped.agg(
            F.count("traffic").alias("event_count"),
            F.count_if(F.col("traffic") == "paid").alias("paid_events"),
            F.count("user_id").alias("user_count"),
        )


class ReturnTimeline(StreamJob):
    """The timeline, starting from the normal and lost reinstalls, as upstream returns stream in."""

    @cached_property
    def _live(self) -> LiveTimeline:
        return LiveTimeline(self.data.spark, self.output)

    @property
    def table(self) -> Table:
        return self._live.timeline

    def source(self) -> DataFrame:
        return upstream_returns(self._stream)

    def prepare(self, empty_df: DataFrame) -> None:
        # Merge the feed returns with the first batch so that the timeline is built only once.
        self._waiting = (
            [self.data.feed_returns] if get_last_batch_id(self._live.log) < 0 else []
        )
        if not upstream_returns(self.data.inputs.table).inputFiles():
            self.merge(empty_df, -1)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._live.merge(
            union_by_name([batch_df, *self._waiting]),
            batch_id + 1,
            self.data.settings.run_date,
        )
        self._waiting = []
