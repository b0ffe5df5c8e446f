"""Access to the tables in an input folder and the DataFrames derived from them."""

from __future__ import annotations

from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.operators.joins import splittable_join, union_by_name
from recohort.operators.sieve import BloomFilter
from recohort.operators.skew import estimate_num_partitions
from recohort.plans import (
    events,
    installs,
    links,
    reinstalls,
    report,
    returns,
    timeline,
)
from recohort.plans.spend import LinkedPurchases, Payers, cast_revenue_to_decimal
from recohort.session import run_concurrently
from recohort.settings import DEFAULTS, Settings
from recohort.sources.inputs import InputTables
from recohort.sources.schemas import USER_KEYS
from recohort.sources.scratch import stage


class Dataset:
    """The raw tables in a folder and the pipeline of results that leads to the cohort report.

    Each result is built on first access. Results that downstream steps read more than once are
    materialized and staged at that point; the rest stay lazy. Assigning to a result, such as a
    stored timeline or a subset of the purchases, overrides it for downstream steps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.inputs = InputTables(spark, folder)
        self.settings = settings
        self._staging_firsts = Lock()
        self._counting_payers = Lock()
        self._ledger_tasks: int | None = None

    def together(self, *names: str) -> list:
        """Build the named results concurrently. They should not stage the same dependencies."""
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in names]
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.inputs.table("activity_snapshots")

    @cached_property
    def identities(self) -> DataFrame:
        return self.inputs.table("identities")

    @cached_property
    def users(self) -> DataFrame:
        return self.inputs.table("users")

    @cached_property
    def partners(self) -> DataFrame:
        return self.inputs.table("partners")

    @cached_property
    def raw_purchases(self) -> DataFrame:
        """Purchases with their original amounts, for results that do not aggregate them."""
        return self.inputs.table("purchases")

    @cached_property
    def purchases(self) -> DataFrame:
        return cast_revenue_to_decimal(self.raw_purchases)

    @cached_property
    def payments(self) -> DataFrame:
        """Purchases with positive revenue, excluding refunds and zero or null amounts."""
        return self.purchases.filter(F.col("revenue_usd") > 0)

    @cached_property
    def registry(self) -> DataFrame:
        return self.inputs.table("app_registry")

    @cached_property
    def feed_rows(self) -> DataFrame:
        return events.feed_rows(self.inputs.table)

    @cached_property
    def events(self) -> DataFrame:
        return events.reinstall_events(self.feed_rows)

    @cached_property
    def normal(self) -> DataFrame:
        apps = self.settings.apps
        days = self.settings.backfill_days
        return reinstalls.normal_reinstalls(self.events, self.snapshots, apps, days)

    @cached_property
    def staged_normal(self) -> DataFrame:
        """Normal reinstalls, staged for reuse by the lost reinstalls and the timeline."""
        return stage(self.normal, "normal_reinstalls")

    @cached_property
    def unknown_links(self) -> DataFrame:
        """Identity rows where neither the user nor the player has an install record."""
        unmatched = reinstalls.anti_join_known_users(
            links.link_rows(self.identities), self.users
        )
        return stage(unmatched, "unknown_links")

    @cached_property
    def lost_candidates(self) -> DataFrame:
        """Each unknown user's first event per day. The user filter is selective, so it runs first."""
        unknown_users = self.unknown_links.select("user_id").distinct()
        prefiltered = BloomFilter(self.unknown_links, ["user_id"]).sift(self.events)
        unknown_user_events = splittable_join(
            prefiltered, unknown_users, ["user_id"], "semi"
        )
        apps = self.settings.apps
        days = self.settings.lost_days
        return stage(
            reinstalls.lost_candidates(unknown_user_events, apps, days),
            "lost_candidates",
        )

    @cached_property
    def lost(self) -> DataFrame:
        candidates, normal = self.together("lost_candidates", "staged_normal")
        normal = BloomFilter(candidates, USER_KEYS).sift(normal)
        days_away = self.settings.assumed_days_away
        return reinstalls.lost_reinstalls(
            candidates, self.unknown_links, normal, days_away
        )

    @cached_property
    def feed_returns(self) -> DataFrame:
        """Normal and lost reinstalls, with their ``reinstall_type``."""
        staged_lost = stage(self.lost, "lost_reinstalls")
        return timeline.feed_returns(self.staged_normal, staged_lost)

    @cached_property
    def returns(self) -> DataFrame:
        """Returns from all five sources, labeled by type."""
        return self.feed_returns.unionByName(
            timeline.upstream_returns(self.inputs.table)
        )

    @cached_property
    def timeline(self) -> DataFrame:
        settings = self.settings
        return timeline.return_timeline(
            self.returns, settings.run_date, settings.dedupe_first
        )

    @cached_property
    def staged_timeline(self) -> DataFrame:
        return stage(self.timeline, "timeline")

    @cached_property
    def first_installs(self) -> DataFrame:
        return installs.first_installs(self.users, self.partners, self.settings.apps)

    @cached_property
    def _staged_firsts(self) -> DataFrame:
        return stage(self.first_installs, "first_installs")

    def _shared_firsts(self) -> DataFrame:
        """Return the first installs, locking so the two concurrent branches stage them once."""
        with self._staging_firsts:
            return self._staged_firsts

    @cached_property
    def payers(self) -> Payers:
        return Payers(self.purchases)

    def _shared_payers(self) -> Payers:
        """Return the payers, locking so the two concurrent branches count them once."""
        with self._counting_payers:
            return self.payers

    @cached_property
    def cohort_members(self) -> DataFrame:
        return installs.cohort_members(self.first_installs, self.settings.install_days)

    @cached_property
    def install_players(self) -> DataFrame:
        apps = self.settings.apps
        days = self.settings.install_days
        return stage(
            installs.install_players(self.users, self.partners, apps, days), "installs"
        )

    @cached_property
    def install_revenue(self) -> DataFrame:
        players = self.install_players
        payers = self._shared_payers()
        return installs.install_revenue(
            players, self.purchases, payers, self._ledger_tasks
        )

    @cached_property
    def eligible_returns(self) -> DataFrame:
        eligible = returns.eligible_returns(
            self.timeline,
            self.identities,
            self._shared_firsts(),
            self.settings.min_days_away,
        )
        return stage(eligible, "eligible_returns")

    @cached_property
    def links(self) -> DataFrame:
        """Deduplicated user-to-player links."""
        return links.distinct_links(self.identities)

    @cached_property
    def linked_purchases(self) -> LinkedPurchases:
        return LinkedPurchases(self.links, self.purchases)

    @cached_property
    def linked_payments(self) -> LinkedPurchases:
        return LinkedPurchases(self.links, self.payments)

    @cached_property
    def credited_links(self) -> DataFrame:
        """User-to-player links used for attribution in the report."""
        return returns.credited_links(self.identities, self._shared_firsts())

    @cached_property
    def credited_purchases(self) -> LinkedPurchases:
        first_installs_df, payers = run_concurrently(
            self.spark, self._shared_firsts, self._shared_payers
        )
        return returns.credited_purchases(
            self.identities, first_installs_df, self.purchases, payers
        )

    @cached_property
    def reinstall_revenue(self) -> DataFrame:
        eligible, credited = self.together("eligible_returns", "credited_purchases")
        return returns.reinstall_revenue(eligible, credited, self._ledger_tasks)

    @cached_property
    def ledger(self) -> DataFrame:
        """The attribution ledger. Both branches are co-partitioned and sized to aggregate by user."""
        *entry_dfs, _ = self.together(
            "install_players", "eligible_returns", "credited_purchases"
        )
        self._ledger_tasks = estimate_num_partitions(union_by_name(entry_dfs))
        return report.build_attribution_ledger(
            *self.together("install_revenue", "reinstall_revenue")
        )

    @cached_property
    def report(self) -> DataFrame:
        return report.cohort_report(self.ledger, self.settings)
