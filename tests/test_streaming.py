"""Streaming results do not depend on arrival order, batch boundaries or restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from recohort.plans.dataset import Dataset
from recohort.sources.inputs import FEEDS, UPSTREAM_RETURNS
from recohort.streaming import activity, feeds, purchases
from tests import awkward
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    at,
    selected_param_values,
    sql_rows,
    stop_before_publishing,
    write_inputs,
)

# Query name -> (job class, streaming source tables, last table written in each micro-batch).
STREAMING_JOBS = {
    "stream_feed_ingest": (feeds.FeedIngest, FEEDS.values(), "table"),
    "stream_normal_reinstalls": (feeds.NormalReinstalls, FEEDS.values(), "table"),
    "stream_daily_returns": (feeds.DailyReturns, FEEDS.values(), "counted"),
    "stream_return_timeline": (feeds.ReturnTimeline, UPSTREAM_RETURNS, "table"),
    "stream_return_purchases": (
        purchases.ReturnPurchases,
        [FEEDS["paid"], "purchases"],
        "returns",
    ),
    "stream_install_revenue": (purchases.InstallRevenue, ["purchases"], "table"),
    "stream_spending_spells": (purchases.SpendingSpells, ["purchases"], "table"),
    "stream_latest_activity": (
        activity.LatestActivity,
        ["activity_snapshots"],
        "table",
    ),
}
NUM_BATCHES = 3


def deliver_with_a_stop(spark, folder, name):
    """Run a job on three random batches, failing the second before its last commit and retrying."""
    job_class, sources, last_table_attr = STREAMING_JOBS[name]
    tables = awkward.tables(seed=2)
    static_tables = {
        table: rows for table, rows in tables.items() if table not in sources
    }
    for batch_id in range(NUM_BATCHES):
        batch = {table: tables[table][batch_id::NUM_BATCHES] for table in sources}
        input_dir = write_inputs(
            folder / "in", batch | ({} if batch_id else static_tables), batch_id
        )
        if batch_id == 1:
            job = job_class(Dataset(spark, input_dir), str(folder / "out"))
            with stop_before_publishing(getattr(job, last_table_attr)):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job.catch_up()
        job = job_class(Dataset(spark, input_dir), str(folder / "out"))
        job.catch_up()
    return job


@pytest.fixture(scope="module")
def runs(request, spark, pool, tmp_path_factory):
    return {
        name: pool.submit(
            deliver_with_a_stop, spark, tmp_path_factory.mktemp(name), name
        )
        for name in selected_param_values(request, "name")
    }


@pytest.mark.parametrize("name", ["stream_feed_ingest"])
def test_invalid_events_are_quarantined_once_with_raw_text(runs, name):
    job = runs[name].result()
    invalid_events_sql = """-- uses: feed_rows
        SELECT feed, event_time FROM feed_rows
        WHERE (app_short IS NULL OR coalesce(customer_user_id, '') = '' OR returned_at IS NULL)
          AND (feed <> 'retargeting'
               OR (retargeting_conversion_type = 'reattribution' AND event_name = 'install'))
    """
    quarantined = job.quarantine.read()
    expected = sql_rows(job.data.inputs.folder, invalid_events_sql)
    assert_same_rows(quarantined.select("feed", "event_time"), expected)
    assert {row.reason for row in quarantined.collect()} == {
        "no_app",
        "no_user",
        "bad_time",
    }


def test_late_purchase_merges_sessions_with_inclusive_thirty_day_gap(spark, tmp_path):
    times = ["2022-01-01", "2022-03-02", "2022-04-01 00:00:01", "2022-01-31"]
    for part, time in enumerate(times):
        input_dir = write_inputs(
            tmp_path / "in", {"purchases": [("g0_as", "p", at(time), 1.0)]}, part
        )
    job = purchases.SpendingSpells(
        Dataset(spark, input_dir), str(tmp_path / "out"), files_per_batch=1
    )
    expected = [
        (at(times[0]), at(times[1]), 3, 3.0),
        (at(times[2]), at(times[2]), 1, 1.0),
    ]
    assert_same_rows(job.catch_up().drop("app_short", "player_id"), expected)
    assert job.table.notes["batch"] == len(times) - 1


def test_timeline_includes_feed_returns_before_upstream_files_arrive(spark, tmp_path):
    tables = awkward.tables(seed=3)
    static_tables = [name for name in tables if name not in UPSTREAM_RETURNS]
    input_dir = write_inputs(tmp_path / "in", tables, only=static_tables)
    data = Dataset(spark, input_dir)
    before = feeds.ReturnTimeline(data, str(tmp_path / "out")).catch_up()
    assert {row.reinstall_type for row in before.collect()} == {"normal", "lost"}

    write_inputs(tmp_path / "in", tables, only=UPSTREAM_RETURNS)
    after = feeds.ReturnTimeline(data, str(tmp_path / "out")).catch_up()
    assert_matches_definition(after, input_dir, "return_timeline")
