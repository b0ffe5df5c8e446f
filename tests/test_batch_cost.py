"""Test that table and scratch writes scale with the batch size rather than the stored state."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from recohort.jobs.batches import apply_batch_idempotently
from recohort.jobs.layouts import upsert_layout
from recohort.jobs.live_report import LiveReport
from recohort.jobs.live_timeline import LiveTimeline
from recohort.plans.dataset import Dataset
from recohort.plans.timeline import upstream_returns
from recohort.sources.table import MAX_LOADS, Table
from recohort.streaming import activity, feeds, purchases
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_returning_user_tables,
    write_inputs,
)

USERS, BATCH = 500, 3


@contextmanager
def only_small_writes():
    """Assert that the block writes data and that no write exceeds a few rows per user in the batch."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )
        )

    with mock.patch.object(DataFrameWriter, "parquet", write_and_count):
        yield
    assert 0 < max(row_counts) <= 4 * BATCH


@pytest.fixture
def data(spark, tmp_path):
    return Dataset(
        spark, write_inputs(tmp_path / "in", make_returning_user_tables(USERS))
    )


@pytest.mark.parametrize(
    "job_type, streamed",
    [
        (activity.LatestActivity, ["activity_snapshots"]),
        (purchases.SpendingSpells, ["purchases"]),
        (purchases.InstallRevenue, ["purchases"]),
        (purchases.ReturnPurchases, ["purchases", "paid_reinstalls"]),
        (feeds.ReturnTimeline, ["hidden_reinstalls"]),
    ],
)
def test_micro_batch_writes_incrementally(data, tmp_path, job_type, streamed):
    job = job_type(data, str(tmp_path / "out"))
    job.catch_up()
    write_inputs(
        tmp_path / "in",
        make_returning_user_tables(BATCH, "2022-06-03"),
        part=1,
        only=streamed,
    )
    with only_small_writes():
        job.catch_up()


def test_timeline_merge_with_new_run_date_writes_incrementally(spark, data, tmp_path):
    returns_df = upstream_returns(data.inputs.table)
    job = LiveTimeline(spark, str(tmp_path / "out"))
    job.merge(returns_df, 0, date(2023, 1, 1))
    with only_small_writes():
        job.merge(returns_df.filter("user_id = 'u1'"), 1, date(2023, 1, 2))
    assert job.timeline.read().filter("day(switch_date) = 2").count() == USERS - 1


def test_report_restatement_writes_incrementally(spark, data, tmp_path):
    job = LiveReport(spark, str(tmp_path / "out"))
    job.open(data)
    with only_small_writes():
        job.restate(data.raw_purchases.filter("player_id IN ('p0', 'p1', 'p2')"), 1)


def test_small_batches_are_compacted_without_rewriting_large_load(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(
        spark.range(20_000).selectExpr("id", "0L AS batch"), upsert_layout("id")
    )
    initial_files = set(table.read().inputFiles())
    for batch_id in range(1, 20):
        batch_df = make_dataframe(
            spark, [(0, batch_id), (batch_id, batch_id)], "id long, batch long"
        )
        apply_batch_idempotently(
            batch_id, (table, lambda metadata: table.append(batch_df, metadata))
        )
    assert len(list(tmp_path.glob("load=*"))) <= MAX_LOADS
    assert (
        initial_files <= set(table.read().inputFiles())
        and table.read().count() == 20_000
    )
    assert_same_rows(
        table.read().filter("batch > 0"), [(n, n or 19) for n in range(20)]
    )
