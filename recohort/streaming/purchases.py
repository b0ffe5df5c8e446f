"""Streaming jobs for purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.money import DECIMAL_SUM_TYPE, total
from recohort.functions.times import day_of, day_start, month_start, parse_time
from recohort.jobs.batches import apply_batch_idempotently
from recohort.jobs.layouts import monthly_layout, upsert_layout
from recohort.jobs.merges import upsert_totals, combine, find_new_rows
from recohort.operators.joins import known, union_by_name
from recohort.operators.periods import Period
from recohort.operators.skew import HotKeys
from recohort.plans.installs import INSTALL_COLUMNS, install_revenue
from recohort.plans.links import distinct_links, link_rows
from recohort.plans.report import payer_conditions
from recohort.plans.spend import LinkedPurchases, cast_revenue_to_decimal
from recohort.sources.schemas import PLAYER_KEYS, REVENUE_COLUMNS, USER_KEYS
from recohort.sources.scratch import stage
from recohort.sources.table import Notes, Table
from recohort.streaming.job import StreamJob

SPELL_GAP = timedelta(days=30)
MATCH_DAYS = 7

_INSTALLER_KEYS = tuple(dict.fromkeys([*USER_KEYS, *INSTALL_COLUMNS]))
_COHORT_KEYS = ("app_short", "install_month")


def cohort_totals(installers: DataFrame) -> DataFrame:
    """Aggregate installs, payers and revenue by app and month. Expects one row per installer."""
    cohorts = installers.groupBy(
        "app_short", month_start("install_date").alias("install_month")
    )
    return cohorts.agg(
        F.count("user_id").alias("installs"),
        *[
            F.count_if(condition & known("user_id")).alias(name)
            for name, condition in payer_conditions(REVENUE_COLUMNS).items()
        ],
        *[total(name).alias(name) for name in REVENUE_COLUMNS],
    )


def _subtract_totals(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    measures = left.drop(*keys).columns
    signed_totals = union_by_name(
        [left, right.withColumns({name: -F.col(name) for name in measures})]
    )
    return signed_totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


class InstallRevenue(StreamJob):
    """Maintain payer counts and revenue by horizon for each install cohort.

    A refund can reduce the payer count, so ``spenders`` tracks totals for every installer with
    revenue. Each cohort is updated by the delta between its affected spenders' totals before and
    after the batch.
    """

    @cached_property
    def spenders(self) -> Table:
        return self._open("spenders")

    def source(self) -> DataFrame:
        return cast_revenue_to_decimal(self._stream("purchases"))

    def prepare(self, empty_df: DataFrame) -> None:
        installers = install_revenue(self.data.install_players, empty_df)
        self.spenders.create(installers.schema, upsert_layout(*_INSTALLER_KEYS))
        if not self.table.exists():
            self.table.overwrite(
                cohort_totals(installers), upsert_layout(*_COHORT_KEYS)
            )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        players = self.data.install_players.join(
            batch_df.select(*PLAYER_KEYS).distinct(), [*PLAYER_KEYS], "semi"
        )
        batch_revenue = stage(
            install_revenue(players, batch_df).filter(known("revenue_all")), "spent"
        )

        def upsert_cohort_totals(metadata: Notes) -> None:
            after = stage(
                self.spenders.matching(batch_revenue.select(*_INSTALLER_KEYS)),
                "spenders",
            )
            before = _subtract_totals(after, batch_revenue, _INSTALLER_KEYS)
            deltas = _subtract_totals(
                cohort_totals(after), cohort_totals(before), _COHORT_KEYS
            )
            upsert_totals(self.table, deltas, _COHORT_KEYS, metadata)

        apply_batch_idempotently(
            batch_id,
            (
                self.spenders,
                lambda metadata: upsert_totals(
                    self.spenders, batch_revenue, _INSTALLER_KEYS, metadata
                ),
            ),
            (self.table, upsert_cohort_totals),
        )


class ReturnPurchases(StreamJob):
    """Join each paid reinstall to its linked players' first-week purchases.

    Both sides are partitioned by month. New returns are joined to all of their players' purchases,
    and new purchases to their users' previously stored returns, so no pair is emitted twice.
    """

    _RETURN = ("app_short", "user_id", "install_time", "media_source")
    _PURCHASE = ("app_short", "player_id", "created", "revenue_usd")
    _MATCH = (*_RETURN, *_PURCHASE[1:])

    @cached_property
    def returns(self) -> Table:
        return self._open("returns")

    @cached_property
    def purchases(self) -> Table:
        return self._open("purchases")

    def source(self) -> DataFrame:
        returns = self._stream("paid_reinstalls").withColumns(
            {
                "user_id": F.col("customer_user_id"),
                "install_time": parse_time("install_time"),
            }
        )
        purchases = self._stream("purchases").filter(known(*PLAYER_KEYS, "created"))
        return union_by_name(
            [
                returns.select(*self._RETURN).filter(known(*USER_KEYS, "install_time")),
                purchases,
            ]
        )

    def prepare(self, empty_df: DataFrame) -> None:
        self.table.create(empty_df.select(*self._MATCH).schema)
        self.returns.create(
            empty_df.select(*self._RETURN).schema, monthly_layout("install_time")
        )
        self.purchases.create(
            empty_df.select(*self._PURCHASE).schema, monthly_layout("created")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_returns = batch_df.filter(known("user_id")).select(*self._RETURN)
        new_returns = stage(find_new_rows(self.returns, batch_returns), "new_returns")
        purchases = batch_df.filter(known("player_id")).select(*self._PURCHASE)
        apply_batch_idempotently(
            batch_id,
            (
                self.table,
                lambda metadata: self.table.append(
                    self._matches(new_returns, purchases), metadata
                ),
            ),
            (
                self.purchases,
                lambda metadata: self.purchases.append(purchases, metadata),
            ),
            (self.returns, lambda metadata: self.returns.append(new_returns, metadata)),
        )

    def _matches(self, new_returns: DataFrame, new_purchases: DataFrame) -> DataFrame:
        def get_time_bounds(df: DataFrame, time_col: str, days: int) -> DataFrame:
            return df.select(
                F.explode(F.array(F.col(time_col), day_start(time_col, days)))
            )

        purchase_bounds = get_time_bounds(new_returns, "install_time", MATCH_DAYS).toDF(
            "created"
        )
        return_bounds = get_time_bounds(new_purchases, "created", -MATCH_DAYS).toDF(
            "install_time"
        )
        first_week = Period.following("install_time", MATCH_DAYS)
        links = link_rows(self.data.identities)

        def semi_join(
            left: DataFrame, right: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            return left.join(
                right.select(*join_keys).distinct(), list(join_keys), "semi"
            )

        def join_purchases(
            returns: DataFrame, purchases: DataFrame, links: DataFrame
        ) -> DataFrame:
            links = stage(distinct_links(links), "links")
            returns = semi_join(returns, links, USER_KEYS)
            linked_purchases = LinkedPurchases(
                links, semi_join(purchases, links, PLAYER_KEYS)
            )
            return linked_purchases.within(
                returns, first_week, HotKeys.find(returns, USER_KEYS)
            )

        all_purchases = union_by_name(
            [new_purchases, self.purchases.near(purchase_bounds)]
        )
        matches = [
            join_purchases(
                new_returns, all_purchases, semi_join(links, new_returns, USER_KEYS)
            )
        ]
        if not self.returns.is_empty():
            stored_returns = self.returns.near(return_bounds)
            matches.append(
                join_purchases(
                    stored_returns,
                    new_purchases,
                    semi_join(links, new_purchases, PLAYER_KEYS),
                )
            )
        return union_by_name(matches).select(*self._MATCH)


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each player's spells (purchase sessions) that overlap or are within ``SPELL_GAP``.

    Spells that start on the same day always merge. Pre-aggregating them leaves at most one row per
    player and day, regardless of the number of purchases.
    """
    aggregations = [
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.sum("revenue").alias("revenue"),
    ]
    daily_spells = spells.groupBy(*PLAYER_KEYS, day_of("spell_start").alias("day")).agg(
        *aggregations
    )
    player_window = Window.partitionBy(*PLAYER_KEYS).orderBy("day")
    max_previous_end = F.max("spell_end").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_spells = daily_spells.withColumn(
        "lapsed", F.col("spell_start") - max_previous_end > F.lit(SPELL_GAP)
    )
    sessionized = daily_spells.withColumn(
        "spell", F.count_if("lapsed").over(player_window)
    )
    return (
        sessionized.groupBy(*PLAYER_KEYS, "spell")
        .agg(*aggregations)
        .select(spells.columns)
    )


class SpendingSpells(StreamJob):
    """Sessionize each player's purchases into spells separated by gaps of more than 30 days.

    A late-arriving purchase may merge two existing spells.
    """

    def source(self) -> DataFrame:
        purchases = cast_revenue_to_decimal(self._stream("purchases"))
        return purchases.filter(
            known(*PLAYER_KEYS, "created") & (F.col("revenue_usd") > 0)
        ).select(
            "app_short",
            "player_id",
            F.col("created").alias("spell_start"),
            F.col("created").alias("spell_end"),
            F.lit(1).cast("long").alias("purchase_rows"),
            F.col("revenue_usd").cast(DECIMAL_SUM_TYPE).alias("revenue"),
        )

    def prepare(self, empty_df: DataFrame) -> None:
        self.table.create(empty_df.schema, upsert_layout(*PLAYER_KEYS))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        apply_batch_idempotently(
            batch_id,
            (
                table,
                lambda metadata: combine(
                    table, batch_df, PLAYER_KEYS, merge_spells, metadata
                ),
            ),
        )
