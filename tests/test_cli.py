"""Test the CLI in-process, using the shared Spark session."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from recohort.cli import build_parser, main
from recohort.plans.dataset import Dataset
from recohort.settings import today
from recohort.sources.table import Table
from tests import awkward
from tests.support import (
    assert_matches_definition,
    assert_matches_sql,
    at,
    simulate_new_run,
    write_inputs,
)


def test_backfill_repair_and_intervals_respect_options(spark, odd, tmp_path, capsys):
    table_args = ["--table", str(tmp_path)]
    common_args = ["--input", odd, "--apps", "g0_as", *table_args]
    main(["backfill", *common_args, "--backfill-days", "2022-03-13"])
    main(
        [
            "repair",
            *common_args,
            "--backfill-days",
            "2022-03-13:2022-03-14",
            "--planned",
        ]
    )
    simulate_new_run()
    main(["intervals", *table_args, "--run-date", "2022-04-01"])

    rows = Table(spark, str(tmp_path)).read().collect()
    loaded_slices = {(row.app_short, row.install_date) for row in rows}
    assert loaded_slices == {("g0_as", date(2022, 3, 13)), ("g0_as", date(2022, 3, 14))}
    assert max(row.switch_date for row in rows) == at("2022-04-01")
    stdout = capsys.readouterr().out
    assert "Reloaded 1 empty slices" in stdout and stdout.count("Unused: ") == 2


def test_compacts_copied_input_in_place(spark, odd, tmp_path):
    main(["copy", "activity_snapshots", "--input", odd, "--table", str(tmp_path)])
    main(["compact", "--table", str(tmp_path), "--key", "event_user"])
    assert_matches_sql(
        Table(spark, str(tmp_path)).read(), odd, "FROM activity_snapshots"
    )
    assert len(list(tmp_path.glob("load=*"))) == 1


def test_stages_read_stored_tables_and_schema_drift_blocks_publishing(spark, tmp_path):
    full_input_dir = write_inputs(tmp_path / "in", awkward.tables(seed=1))
    data = Dataset(spark, full_input_dir)
    projects_dir, normal_dir, lost_dir, timeline_dir, report_dir = (
        str(tmp_path / name) for name in "pnltr"
    )
    snapshots_df = data.snapshots.join(
        data.registry.select("app_short", "project_id"), "app_short"
    )
    snapshots_df.drop("app_short").write.partitionBy("project_id").parquet(projects_dir)
    # Leave the input snapshots empty so that no stage can fall back on them.
    input_dir = write_inputs(
        tmp_path / "rest", awkward.tables(seed=1) | {"activity_snapshots": []}
    )
    common_args = ["--input", input_dir, "--run-date", "2023-12-01", "--table"]
    report_args = [
        "build",
        "report",
        *common_args,
        report_dir,
        "--timeline",
        timeline_dir,
    ]

    with pytest.raises(SystemExit, match="No table has been published"):
        main(report_args)
    main(["backfill", *common_args, normal_dir, "--projects", projects_dir])
    main(["build", "lost", *common_args, lost_dir, "--normal", normal_dir])
    main(
        [
            "build",
            "timeline",
            *common_args,
            timeline_dir,
            "--normal",
            normal_dir,
            "--lost",
            lost_dir,
        ]
    )
    main([*report_args, "--publish-as", "staged_report"])

    file = tmp_path / "rest/purchases.parquet/part-0.parquet"
    pq.write_table(pq.read_table(file).rename_columns({"revenue_usd": "amount"}), file)
    with pytest.raises(SystemExit, match="purchases lacks revenue_usd"):
        main(report_args)
    assert_matches_definition(
        spark.table("staged_report"), full_input_dir, "cohort_report"
    )


def test_run_date_defaults_to_today():
    assert build_parser().parse_args(["intervals", "--table", "t"]).run_date == today()


def test_unknown_app_exits_with_error_message(spark, odd, tmp_path):
    with pytest.raises(SystemExit, match="Not in the app registry"):
        main(["backfill", "--input", odd, "--table", str(tmp_path), "--apps", "g9_gp"])


def test_query_writes_parquet_to_new_directory(spark, odd, tmp_path):
    main(
        ["query", "first_installs", "--input", odd, "--parquet", str(tmp_path / "out")]
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "out")), odd, "first_installs"
    )


def test_query_respects_apps_option(spark, odd, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "query",
            "first_installs",
            "--input",
            odd,
            "--apps",
            "g1_gp",
            "--parquet",
            output_dir,
        ]
    )
    assert {row.app_short for row in spark.read.parquet(output_dir).collect()} == {
        "g1_gp"
    }


def test_audience_is_partitioned_by_app_and_overwritten_by_next_run(
    spark, odd, tmp_path
):
    table_dir = str(tmp_path / "audience")
    output_dir = str(tmp_path / "out")
    for run_date in ("2022-06-15", "2023-12-01"):
        simulate_new_run()
        args = ["--input", odd, "--table", table_dir, "--run-date", run_date]
        main(["audience", *args, "--publish-as", "audience"])
    assert_matches_definition(spark.table("audience"), odd, "dormant_payer_audience")
    main(["export", "--table", table_dir, "--parquet", output_dir])
    assert_matches_definition(
        spark.read.parquet(output_dir), odd, "dormant_payer_audience"
    )
    assert any(
        "/app=g0_as/" in file for file in Table(spark, table_dir).read().inputFiles()
    )


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert (
        "cohort_report               Publish the monthly report"
        in capsys.readouterr().out
    )


def test_rejects_reversed_date_range():
    with pytest.raises(SystemExit):
        main(
            "backfill --input a --table b --backfill-days 2022-02-01:2022-01-01".split()
        )
