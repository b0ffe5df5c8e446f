"""Run all jobs in dependency order, from the raw tables to the stored report."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.jobs import builds, rewrites, slices
from recohort.jobs.layouts import SLICE_LAYOUT
from recohort.operators.joins import union_by_name
from recohort.plans.dataset import Dataset
from recohort.plans.timeline import feed_returns, upstream_returns
from recohort.settings import DEFAULTS, Settings
from recohort.sources.registry import resolve_apps
from recohort.sources.schemas import INPUT_SCHEMAS
from recohort.sources.scratch import scratch_scope
from recohort.sources.table import Notes, Table

_log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a refresh stage fails. Earlier stages are committed, and later ones have not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(
            f"The refresh stopped in the stage '{stage}'; run it again to resume"
        )
        self.stage = stage


class Refresh:
    """Builds five tables in ``output``, with each stage reading the stored output of earlier stages.

    Each stage commits a checkpoint together with its data. A refresh with the same input files,
    settings and ``label`` resumes after the last completed stage; otherwise it starts over. If
    ``database`` is set, each table is also registered there under its directory name.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str,
        settings: Settings = DEFAULTS,
        label: str = "",
        database: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = input_dir
        self._settings = settings
        self._label = label, database

        def make_table(name: str) -> Table:
            return Table(spark, f"{output}/{name}", database and f"{database}.{name}")

        self.normal = make_table("reinstall_intervals")
        self.reengagements = make_table("reengagement_intervals")
        self.lost = make_table("lost_reinstalls")
        self.timeline = make_table("return_timeline")
        self.report = make_table("cohort_report")

    @property
    def tables(self) -> dict[str, Table]:
        """The five output tables, keyed by name."""
        tables = (
            self.normal,
            self.reengagements,
            self.lost,
            self.timeline,
            self.report,
        )
        return {table.path.rpartition("/")[2]: table for table in tables}

    def run(self) -> list[str]:
        """Validate the inputs, run the pending stages, and return their names."""
        data = self._dataset()
        data.inputs.check(*INPUT_SCHEMAS)
        resolve_apps(data.registry, self._settings.apps)
        inputs = data.inputs.fingerprint(), self._settings, self._label
        refresh_id = hashlib.sha256(repr(inputs).encode()).hexdigest()
        stages = [
            ("backfill", self.normal, self._backfill),
            ("repair", self.normal, self._repair),
            ("reinstall intervals", self.normal, self._reinstall_intervals),
            (
                "re-engagement intervals",
                self.reengagements,
                self._reengagement_intervals,
            ),
            ("lost reinstalls", self.lost, self._lost_reinstalls),
            ("timeline", self.timeline, self._timeline),
            ("report", self.report, self._report),
        ]
        executed_stages: list[str] = []
        for stage_index, (name, table, run_stage) in enumerate(stages):
            if not executed_stages and _is_stage_complete(
                table, refresh_id, stage_index
            ):
                continue
            _log.info("Starting stage: %s", name)
            try:
                with scratch_scope(self._spark):
                    run_stage({"refresh": refresh_id, "stage": stage_index})
            except Exception as error:
                raise StageFailed(name) from error
            table.free_replaced()
            executed_stages.append(name)
        return executed_stages

    def summary(self) -> DataFrame:
        """Return the row count, distinct app count and date range of each output table."""
        return union_by_name(
            _summarize_table(name, table.read()) for name, table in self.tables.items()
        )

    def _dataset(self) -> Dataset:
        return Dataset(self._spark, self._folder, self._settings)

    def _backfill(self, notes: Notes) -> None:
        self.normal.overwrite(self._dataset().normal, SLICE_LAYOUT, notes)

    def _repair(self, notes: Notes) -> None:
        slices.repair_missing_slices(self._dataset(), self.normal, notes=notes)

    def _add_switch_dates(self, table: Table, notes: Notes) -> None:
        settings = self._settings
        rewrites.add_switch_dates(
            table, settings.run_date, settings.dedupe_first, notes
        )

    def _reinstall_intervals(self, notes: Notes) -> None:
        self._add_switch_dates(self.normal, notes)

    def _reengagement_intervals(self, notes: Notes) -> None:
        source_df = self._dataset().inputs.table("reengagements_direct")
        self.reengagements.overwrite(source_df, notes={"refresh": ""})
        self._add_switch_dates(self.reengagements, notes)

    def _lost_reinstalls(self, notes: Notes) -> None:
        data = builds.with_stored_results(self._dataset(), normal=self.normal)
        builds.build_lost_reinstalls(data, self.lost, notes)

    def _timeline(self, notes: Notes) -> None:
        data = self._dataset()
        feed_returns_df = feed_returns(self.normal.read(), self.lost.read())
        data.returns = union_by_name(
            [feed_returns_df, upstream_returns(self._upstream)]
        )
        builds.build_timeline(data, self.timeline, notes)

    def _upstream(self, name: str) -> DataFrame:
        if name == "reengagements_direct":
            return self.reengagements.read()
        return self._dataset().inputs.table(name)

    def _report(self, notes: Notes) -> None:
        data = builds.with_stored_results(self._dataset(), timeline=self.timeline)
        builds.publish_report(data, self.report, notes)


def _is_stage_complete(table: Table, refresh_id: str, stage: int) -> bool:
    notes = table.notes
    return notes.get("refresh") == refresh_id and notes["stage"] >= stage


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    date_col = "install_date" if "install_date" in df.columns else "install_month"
    return df.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("app_short").alias("app_count"),
        F.min(date_col).alias("first_day"),
        F.max(date_col).alias("last_day"),
    )
