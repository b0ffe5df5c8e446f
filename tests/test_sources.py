"""Test input reads and crash-safe table writes."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recohort.sources import catalog, scratch
from recohort.sources.files import HadoopFileSystem
from recohort.sources.inputs import InputTables
from recohort.sources.projects import read_project_snapshots
from recohort.sources.registry import UnknownApp, lookup_project_id
from recohort.sources.schemas import SchemaMismatch
from recohort.sources.table import TableLayout, Table
from tests.support import (
    Stopped,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    collect_rows,
    simulate_new_run,
    stop_before_publishing,
)

SCHEMA = "part string, key string, value int"
ROWS = [("a", "x", 1), ("a", None, 2), ("b/c=d", "x", 3), (None, "x", 4)]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path / "table"))
    partitioned_table.overwrite(
        make_dataframe(spark, ROWS, SCHEMA), TableLayout("part"), {"batch": 1}
    )
    return partitioned_table


def test_reopened_table_has_same_rows_and_metadata(spark, table):
    reopened = Table(spark, table.path)
    assert_same_rows(reopened.read(), ROWS)
    assert_same_rows(reopened.read(["b/c=d"]), ROWS[2:3])
    assert reopened.notes == {"batch": 1}


def test_reading_uncommitted_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["b/c=d"]).inputFiles()
    keys = make_dataframe(spark, [("a", None), (None, "x")], "part string, key string")
    table.upsert(make_dataframe(spark, [("a", None, 20)], SCHEMA), keys)
    assert_same_rows(table.read(), [("a", "x", 1), ("a", None, 20), ("b/c=d", "x", 3)])
    assert table.read(["b/c=d"]).inputFiles() == unaffected_files


def test_append_allows_missing_columns_but_rejects_type_changes(spark, table):
    table.append(make_dataframe(spark, [("a", "y")], "part string, key string"))
    assert_same_rows(table.read(), [*ROWS, ("a", "y", None)])
    with pytest.raises(SchemaMismatch):
        table.append(make_dataframe(spark, [("a", "1")], "part string, value string"))


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    with stop_before_publishing(table), pytest.raises(Stopped):
        table.overwrite(table.read().drop("value"), notes={"batch": 2})
    reopened = Table(spark, table.path)
    assert_same_rows(reopened.read(), ROWS)
    assert reopened.notes == {"batch": 1}
    assert len(reopened.unused_folders()) == 1


def test_failed_write_raises_and_leaves_no_orphan_files(table):
    with pytest.raises(Exception, match="bad row"):
        table.append(table.read().filter(F.raise_error(F.lit("bad row")).isNull()))
    assert_same_rows(table.read(), ROWS)
    assert table.unused_folders() == []


def test_cleanup_only_deletes_directories_from_current_run(spark, table):
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.write_text("not the table's")
    (first_load_dir,) = Path(table.path).glob("load=*")
    simulate_new_run()
    for _ in range(2):
        reopened = Table(spark, table.path)
        reopened.overwrite(reopened.read())
    reopened.free_replaced()
    assert reopened.unused_folders() == [str(first_load_dir)]
    assert unrelated_file.exists()
    assert_same_rows(reopened.read(), ROWS)


def test_second_write_of_same_version_fails(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "version")
    fs.create_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "first"
    assert fs.names(str(tmp_path)) == ["version"]


def test_staging_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        staged_df = scratch.stage(spark.range(3), "numbers")
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_df.count() == 3 and file.exists()
    assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [1], "app": ["g0_as"]}), tmp_path / "identities.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="identities lacks id:string, player_id:string"
    ):
        InputTables(spark, str(tmp_path)).check("identities")


def test_typed_table_casts_by_position_and_enforces_length_limits(spark, tmp_path):
    schema = StructType.fromDDL("country string, amount double")
    with catalog.temporary_name(spark, "typed") as name:
        catalog.create_typed_table(spark, name, schema, str(tmp_path), {"country": 2})
        catalog.insert_by_position(
            make_dataframe(spark, [("DE  ", 1)], "amount string, country int"), name
        )
        assert collect_rows(spark.table(name)) == [("DE", 1.0)]
        with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
            catalog.insert_by_position(
                make_dataframe(spark, [("USA", 1)], "a string, b int"), name
            )
        catalog.create_typed_table(spark, name, schema, str(tmp_path))
        assert spark.table(name).isEmpty()
    assert not spark.catalog.tableExists(name)


def test_managed_table_is_never_dropped(spark, tmp_path):
    spark.range(1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="left alone"):
        catalog.create_typed_table(
            spark, "somebody_elses", spark.range(1).schema, str(tmp_path)
        )
    assert spark.table("somebody_elses").count() == 1


def test_grouping_by_bucket_key_avoids_shuffle(spark, tmp_path):
    with catalog.temporary_name(spark, "bucketed") as name:
        catalog.write_bucketed(
            make_dataframe(spark, ROWS, SCHEMA), name, str(tmp_path), "key", 4, ["key"]
        )
        counts = spark.table(name).groupBy("key").count()
        assert "Exchange" not in physical_plan(counts)
        assert_same_rows(counts, [("x", 3), (None, 1)])


def test_project_tables_are_resolved_through_registry(spark, odd, tmp_path):
    registry = InputTables(spark, odd).table("app_registry")
    for project_id in (100, 101):
        (tmp_path / f"project_id={project_id}").mkdir()
        snapshots = pa.table(
            {"event_user": ["u"], "last_active": [project_id], "hour": [0]}
        )
        pq.write_table(
            snapshots, tmp_path / f"project_id={project_id}" / "part.parquet"
        )
    actual = read_project_snapshots(str(tmp_path), registry, ["g0_as", "g3_gp"])
    assert collect_rows(actual.select("app_short", "last_active")) == [("g0_as", 100)]
    assert not any("project_id=101" in file for file in actual.inputFiles())
    assert read_project_snapshots(str(tmp_path), registry, ["g3_gp"]).isEmpty()
    with pytest.raises(UnknownApp, match="_gp"):
        read_project_snapshots(str(tmp_path), registry, ["g0_as", "_gp"])


def test_strict_lookup_fails_on_unknown_app_code(spark, odd):
    codes = make_dataframe(spark, [("g0_as",), ("g9_gp",)], "app_short string")
    with pytest.raises(Exception, match="Not in the app registry: g9_gp"):
        lookup_project_id(
            codes, InputTables(spark, odd).table("app_registry"), strict=True
        ).collect()
