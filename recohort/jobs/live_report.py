"""Incremental updates to a stored cohort report as new purchases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.functions.money import DECIMAL_SUM_TYPE
from recohort.jobs.batches import apply_batch_idempotently
from recohort.jobs.layouts import upsert_layout
from recohort.operators.joins import splittable_join, union_by_name
from recohort.plans.dataset import Dataset
from recohort.plans.installs import install_revenue
from recohort.plans.report import (
    LEDGER_AMOUNTS,
    LEDGER_DIMENSIONS,
    build_attribution_ledger,
    cohort_report,
    with_report_group,
)
from recohort.plans.returns import reinstall_revenue
from recohort.plans.spend import LinkedPurchases, cast_revenue_to_decimal
from recohort.session import run_concurrently
from recohort.settings import DEFAULTS, Settings
from recohort.sources.schemas import (
    PLAYER_KEYS,
    REPORT_GROUP_KEYS,
    STORED_REPORT_SCHEMA,
    USER_KEYS,
)
from recohort.sources.scratch import stage
from recohort.sources.table import Notes, Table

_MEASURES = [
    name for name in STORED_REPORT_SCHEMA.names if name not in REPORT_GROUP_KEYS
]
_COMPARED_MEASURES = ("payers_all", "revenue_365", "revenue_all")


class LiveReport:
    """A cohort report stored in one directory with its source installs, returns and links.

    Payer counts are not additive, and a refund can remove a payer. Revenue per user is additive,
    so each batch of purchases is appended as ledger entries for the users its players map to. The
    report is then adjusted by the delta between those users' metrics with and without the new
    entries. No other user is processed, and earlier purchases are never read again.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self._settings = settings
        self._installs = Table(spark, f"{base_dir}/installs")
        self._returns = Table(spark, f"{base_dir}/returns")
        self._links = Table(spark, f"{base_dir}/links")
        self.entries = Table(spark, f"{base_dir}/entries")
        self.report = Table(spark, f"{base_dir}/report")

    def open(self, data: Dataset) -> None:
        """Write the dataset's report as batch 0, unless a report already exists."""
        if self.report.exists():
            return
        notes = {"batch": 0}
        run_concurrently(
            data.spark,
            lambda: self._installs.overwrite(data.install_players),
            lambda: self._returns.overwrite(data.eligible_returns),
            lambda: self._links.overwrite(data.credited_links),
        )
        self.entries.overwrite(
            _build_batch_ledger(*self._basis(), data.purchases, 0), notes=notes
        )
        report = cohort_report(self.entries.read(), self._settings)
        self.report.overwrite(
            report.to(STORED_REPORT_SCHEMA), upsert_layout(*REPORT_GROUP_KEYS), notes
        )

    def restate(self, purchases: DataFrame, batch_id: int) -> None:
        """Apply a batch of purchases, which must not overlap earlier batches. Batch IDs start at 1."""

        def append_entries(notes: Notes) -> None:
            ledger = _build_batch_ledger(
                *self._basis_for(purchases),
                cast_revenue_to_decimal(purchases),
                batch_id,
            )
            self.entries.append(
                ledger.filter(F.greatest(*map(F.abs, LEDGER_AMOUNTS)) > 0), notes
            )

        def update_report(notes: Notes) -> None:
            self.report.append(self._restated_groups(batch_id), notes)

        apply_batch_idempotently(
            batch_id, (self.entries, append_entries), (self.report, update_report)
        )

    def _basis(self) -> list[DataFrame]:
        return [table.read() for table in (self._installs, self._returns, self._links)]

    def _basis_for(self, purchases: DataFrame) -> list[DataFrame]:
        """Return the installs, returns and links of the users the purchases are attributed to."""
        players = stage(purchases.select(*PLAYER_KEYS).distinct().dropna(), "players")
        links = stage(self._links.matching(players), "links")
        users = stage(
            union_by_name([links, self._installs.matching(players)]).select(*USER_KEYS),
            "users",
        )
        user_dfs = [
            stage(table.matching(users), "own")
            for table in (self._installs, self._returns)
        ]
        return [*user_dfs, links]

    def _restated_groups(self, batch_id: int) -> DataFrame:
        is_new = F.col("batch") == batch_id
        new_entries = with_report_group(
            self.entries.read().filter(is_new), self._settings
        )
        entries = stage(
            self.entries.matching(stage(new_entries.select(*USER_KEYS), "users")),
            "entries",
        )
        groups = stage(new_entries.select(*REPORT_GROUP_KEYS).distinct(), "groups")

        def compute_metrics(df: DataFrame) -> DataFrame:
            sums = [F.sum(name).alias(name) for name in LEDGER_AMOUNTS]
            report = cohort_report(
                df.groupBy(*LEDGER_DIMENSIONS).agg(*sums), self._settings
            )
            return splittable_join(
                report, groups, REPORT_GROUP_KEYS, "semi", nulls_match=True
            )

        def apply_sign(report: DataFrame, sign: int) -> DataFrame:
            return report.withColumns(
                {name: F.col(name).cast(DECIMAL_SUM_TYPE) * sign for name in _MEASURES}
            )

        stored = self.report.matching(groups)
        before = compute_metrics(entries.filter(~is_new))
        terms = union_by_name(
            [
                apply_sign(stored, 1),
                apply_sign(before, -1),
                apply_sign(compute_metrics(entries), 1),
            ]
        )
        totals = terms.groupBy(*REPORT_GROUP_KEYS).agg(
            *[F.sum(name).alias(name) for name in _MEASURES]
        )
        return totals.to(STORED_REPORT_SCHEMA)


def _build_batch_ledger(
    installs: DataFrame,
    returns: DataFrame,
    links: DataFrame,
    purchases: DataFrame,
    batch_id: int,
) -> DataFrame:
    return_revenue = reinstall_revenue(returns, LinkedPurchases(links, purchases))
    ledger = build_attribution_ledger(
        install_revenue(installs, purchases), return_revenue
    )
    amounts = {name: F.col(name).cast(DECIMAL_SUM_TYPE) for name in LEDGER_AMOUNTS}
    return ledger.withColumns({**amounts, "batch": F.lit(batch_id).cast("long")})


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each group's lifetime payers, first-year revenue and lifetime revenue in two reports."""
    old_df, new_df = (
        report.select(
            *REPORT_GROUP_KEYS,
            *[F.col(name).alias(f"{name}_{suffix}") for name in _COMPARED_MEASURES],
        )
        for report, suffix in ((before, "before"), (after, "after"))
    )
    measures = [
        f"{name}_{suffix}"
        for name in _COMPARED_MEASURES
        for suffix in ("before", "after")
    ]
    joined_df = splittable_join(
        new_df, old_df, REPORT_GROUP_KEYS, "left", nulls_match=True
    )
    return joined_df.select(*REPORT_GROUP_KEYS, *measures)
