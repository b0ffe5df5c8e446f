"""Test batch job guarantees: idempotency, crash recovery and preservation of unaffected data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recohort.jobs import builds, intake, rewrites, slices
from recohort.jobs.layouts import SLICE_LAYOUT, clustered_layout
from recohort.jobs.live_report import LiveReport
from recohort.jobs.live_timeline import LiveTimeline
from recohort.jobs.refresh import Refresh, StageFailed
from recohort.jobs.slices import WriteMode
from recohort.plans.coverage import planned_slices
from recohort.plans.dataset import Dataset
from recohort.plans.report import LEDGER_AMOUNTS
from recohort.settings import DEFAULTS, DayRange, Settings
from recohort.sources.inputs import FEEDS
from recohort.sources.registry import UnknownApp
from recohort.sources.schemas import RETURN_RECORD_SCHEMA, SchemaMismatch
from recohort.sources.table import TableLayout, Table
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    at,
    configured,
    epoch_seconds,
    make_dataframe,
    collect_rows,
    stop_before_publishing,
    write_inputs,
)

APPS, DAYS = DEFAULTS.apps, DEFAULTS.backfill_days
MARCH = DayRange(date(2022, 3, 13), date(2022, 3, 19))


@pytest.fixture(scope="module")
def data(spark, odd):
    return Dataset(spark, odd)


@pytest.fixture(scope="module")
def normal(data):
    return collect_rows(data.normal)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def overwrite_table(table, rows):
    table.overwrite(
        make_dataframe(table.spark, rows, RETURN_RECORD_SCHEMA), SLICE_LAYOUT
    )


def in_march(row):
    return row[0] == "g0_as" and MARCH.first <= row[2] <= MARCH.last


def read_data_files(table):
    return [
        pq.read_table(file.removeprefix("file://"))
        for file in table.read().inputFiles()
    ]


def test_overlapping_backfills_match_full_backfill(data, table, normal):
    slices.backfill(data, table, APPS, DayRange(DAYS.first, MARCH.last))
    with stop_before_publishing(table), pytest.raises(Stopped):
        slices.backfill(data, table, APPS, DayRange(MARCH.first, DAYS.last))
    slices.backfill(
        data, Table(data.spark, table.path), APPS, DayRange(MARCH.first, DAYS.last)
    )
    assert_same_rows(table.read(), normal)


def test_backfill_rejects_unknown_app_before_writing(data, table):
    with pytest.raises(UnknownApp, match="_gp"):
        slices.backfill(data, table, ["g0_as", "_gp"], DAYS)
    assert not Path(table.path).exists()


def test_append_duplicates_slice_and_replace_restores_it(spark, data, table, normal):
    overwrite_table(table, normal)
    slices_df = planned_slices(spark, ["g0_as"], MARCH)
    duplicates = list(filter(in_march, normal))
    assert duplicates
    slices.load_slices(data, table, slices_df, WriteMode.APPEND)
    assert_same_rows(table.read(), normal + duplicates)
    slices.load_slices(data, table, slices_df, WriteMode.REPLACE)
    assert_same_rows(table.read(), normal)


def test_replace_clears_slice_with_no_source_rows(spark, table, normal, tmp_path):
    overwrite_table(table, normal)
    empty_data = Dataset(spark, write_inputs(tmp_path / "nothing", {}))
    slices.load_slices(
        empty_data, table, planned_slices(spark, ["g0_as"], MARCH), WriteMode.REPLACE
    )
    assert_same_rows(table.read(), [row for row in normal if not in_march(row)])


def test_backfill_rewrites_only_affected_daily_partitions(data, table, normal):
    table.create(RETURN_RECORD_SCHEMA, TableLayout("install_date"))
    slices.backfill(data, table, APPS, DAYS)
    unaffected_files = table.read(["2022-03-20"]).inputFiles()
    slices.backfill(data, table, ["g0_as"], MARCH)
    assert (
        unaffected_files and table.read(["2022-03-20"]).inputFiles() == unaffected_files
    )
    assert_same_rows(table.read(), normal)


def test_repair_preserves_files_and_needs_planned_slices_to_detect_missing_day(
    data, table, normal
):
    rows_without_day = [row for row in normal if row[2] != date(2022, 6, 15)]
    rows_with_gaps = [
        row for row in rows_without_day if (row[0], row[2]) != ("g0_as", MARCH.first)
    ]
    assert len(rows_with_gaps) < len(rows_without_day) < len(normal)
    overwrite_table(table, rows_with_gaps)
    initial_files = set(table.read().inputFiles())
    slices.repair_missing_slices(data, table)
    assert_same_rows(table.read(), rows_without_day)
    slices.repair_missing_slices(data, table, planned_slices(data.spark, APPS, DAYS))
    assert_same_rows(table.read(), normal)
    assert initial_files < set(table.read().inputFiles())


def test_repair_and_merge_prune_partitions_for_distant_gaps(
    spark, data, table, normal, tmp_path
):
    days = date(2021, 3, 13), date(2023, 3, 13)
    hours = [epoch_seconds(at(str(day))) for day in days]
    gap_partitions = {f"month={day.replace(day=1)}" for day in days} | {
        f"hour={hour}" for hour in hours
    }
    for name in (*FEEDS.values(), "activity_snapshots"):
        df = data.inputs.table(name)
        table_dir = tmp_path / f"{name}.parquet"
        df.write.partitionBy(df.columns[-1]).parquet(str(table_dir))
        # Corrupt the other partitions so reading them fails. Keep the first file for schema inference.
        for file in sorted(table_dir.glob("*/*.parquet"))[1:]:
            if file.parent.name not in gap_partitions:
                file.write_bytes(b"not Parquet")
    gaps_df = make_dataframe(
        spark, [("g0_as", day) for day in days], "app_short string, install_date date"
    )
    expected = [row for row in normal if row[0] == "g0_as" and row[2] in days]
    assert {row[2] for row in expected} == set(days)

    partitioned_data = Dataset(spark, str(tmp_path))
    overwrite_table(table, [])
    slices.repair_missing_slices(partitioned_data, table, gaps_df)
    assert_same_rows(table.read(), expected)
    overwrite_table(table, [])
    slices.merge_events(
        partitioned_data, table, data.events.join(gaps_df, gaps_df.columns, "semi")
    )
    assert_same_rows(table.read(), expected)


def test_merge_events_keeps_earliest_event_and_is_idempotent(data, table, normal):
    is_morning = F.hour("install_time") < 12
    slices.merge_events(data, table, data.events.filter(~is_morning))
    slices.merge_events(data, table, data.events.filter(is_morning))
    merged_files = set(table.read().inputFiles())
    slices.merge_events(data, table, data.events)
    assert_same_rows(table.read(), normal)
    assert set(table.read().inputFiles()) == merged_files


def test_interrupted_rewrite_preserves_data_and_completes_on_retry(table, normal, odd):
    overwrite_table(table, normal)
    with stop_before_publishing(table), pytest.raises(Stopped):
        rewrites.add_switch_dates(table, DEFAULTS.run_date)
    assert_same_rows(table.read(), normal)
    for _ in range(2):
        rewrites.add_switch_dates(Table(table.spark, table.path), DEFAULTS.run_date)
    assert_matches_definition(table.read(), odd, "reinstall_intervals")
    assert len(list(Path(table.path).glob("load=*"))) == 1


@pytest.mark.parametrize(
    "switch", ["adaptive.coalescePartitions.enabled", "adaptive.enabled"]
)
def test_compaction_preserves_rows_in_fewer_clustered_sorted_files(
    spark, data, table, switch
):
    table.overwrite(data.snapshots, TableLayout("hour"))
    initial_file_count = len(table.read().inputFiles())
    with configured(spark, {f"spark.sql.{switch}": "false"}):
        rewrites.compact_table(table, clustered_layout("event_user"))
    assert_same_rows(table.read(), data.snapshots)
    files = [
        file.select(["app_short", "event_user"]) for file in read_data_files(table)
    ]
    assert 1 < len(files) < initial_file_count
    sort_keys = [(name, "ascending") for name in files[0].column_names]
    assert all(
        file == file.sort_by(sort_keys, null_placement="at_start") for file in files
    )
    users_per_file = [set(file["event_user"].to_pylist()) for file in files]
    assert sum(map(len, users_per_file)) == len(set().union(*users_per_file))
    assert table.unused_folders() == []


def test_feed_rows_are_loaded_or_quarantined_and_reads_prune_by_month(
    spark, data, table, tmp_path
):
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        intake.load_feeds(data.feed_rows, table, quarantine)
    assert table.read().count() + quarantine.read().count() == data.feed_rows.count()
    assert dict(table.read().dtypes)["event_time"] == "timestamp_ntz"
    assert ("N/A", "bad_time") in collect_rows(
        quarantine.read().select("event_time", "reason")
    )
    files = intake.read_months(table, MARCH).inputFiles()
    assert files and all("/month=2022-03-01/" in file for file in files)


def test_rejects_return_source_with_wrong_column_order(data, table):
    hidden_df = data.inputs.table("hidden_reinstalls")
    with pytest.raises(SchemaMismatch, match="hidden"):
        sources = {"hidden": hidden_df.select(hidden_df.columns[::-1])}
        intake.load_typed_returns(sources, "never_made", table.path, table)


def test_timeline_handles_late_returns_and_new_run_date_after_restart(
    data, odd, tmp_path
):
    bucket = F.pmod(F.xxhash64("install_time", "media_source"), F.lit(3))
    first_df, second_df, third_df = (data.returns.filter(bucket == i) for i in range(3))
    earlier_run_date = date(2023, 9, 1)
    job = LiveTimeline(data.spark, str(tmp_path))
    job.merge(first_df, 0, earlier_run_date)
    with stop_before_publishing(job.timeline), pytest.raises(Stopped):
        job.merge(second_df, 1, earlier_run_date)

    restarted = LiveTimeline(data.spark, str(tmp_path))
    with pytest.raises(ValueError, match="Batch 1 was left unfinished"):
        restarted.merge(third_df, 2, earlier_run_date)
    for batch_id, returns_df in ((1, second_df), (1, second_df), (2, third_df)):
        restarted.merge(returns_df, batch_id, earlier_run_date)
    restarted.merge(third_df.limit(0), 3, DEFAULTS.run_date)
    assert_matches_definition(restarted.timeline.read(), odd, "return_timeline")


def test_restated_report_matches_full_rebuild_after_restart(spark, odd, tmp_path):
    data = Dataset(spark, odd)
    is_late = F.coalesce(F.col("revenue_usd").isin(-4.5, -1.0, 20.0), F.lit(False))
    late_df, data.purchases = data.purchases.filter(is_late), data.purchases.filter(
        ~is_late
    )
    job = LiveReport(spark, str(tmp_path))
    job.open(data)
    with stop_before_publishing(job.report), pytest.raises(Stopped):
        job.restate(late_df, 1)

    restarted = LiveReport(spark, str(tmp_path))
    restarted.open(data)
    for _ in range(2):
        restarted.restate(late_df, 1)
    ledger_entries = (
        restarted.entries.read().filter("batch = 1").select(*LEDGER_AMOUNTS).collect()
    )
    assert ledger_entries and all(any(amounts) for amounts in ledger_entries)
    assert dict(restarted.report.read().dtypes)["payers_all"] == "int"
    assert_matches_definition(
        builds.read_report(restarted.report), odd, "cohort_report"
    )


def test_refresh_resumes_from_failed_stage_and_restarts_on_new_files(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", awkward.tables(1))
    refresh = Refresh(spark, input_dir, str(tmp_path))
    with stop_before_publishing(refresh.lost), pytest.raises(StageFailed) as exc_info:
        refresh.run()
    assert exc_info.value.stage == "lost reinstalls"
    assert not refresh.timeline.exists()

    restarted = Refresh(spark, input_dir, str(tmp_path))
    assert restarted.run() == ["lost reinstalls", "timeline", "report"]
    assert restarted.run() == []
    direct_rows = collect_rows(restarted.reengagements.read().drop("switch_date"))
    reference_dir = write_inputs(
        tmp_path / "stored", awkward.tables(1) | {"reengagements_direct": direct_rows}
    )
    for name, output_table in restarted.tables.items():
        assert_matches_definition(output_table.read(), reference_dir, name)

    relabelled = Refresh(spark, input_dir, str(tmp_path), label="again")
    with stop_before_publishing(relabelled.normal), pytest.raises(
        StageFailed, match="backfill"
    ):
        relabelled.run()
    write_inputs(tmp_path / "in", awkward.tables(2), part=1, only=["purchases"])
    with stop_before_publishing(restarted.normal), pytest.raises(
        StageFailed, match="backfill"
    ):
        restarted.run()


def test_refresh_validates_apps_before_writing(spark, odd, tmp_path):
    with pytest.raises(UnknownApp):
        Refresh(spark, odd, str(tmp_path), Settings(apps=("g9_gp",))).run()
    assert list(tmp_path.iterdir()) == []
