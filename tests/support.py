"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recohort import plain_sql
from recohort.functions.money import decimals_to_doubles
from recohort.operators.skew import HOT_KEY_SETTING
from recohort.sources import table as stored_tables
from recohort.sources.schemas import INPUT_SCHEMAS
from recohort.sources.table import Table

Rows = Sequence[tuple]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def epoch_seconds(timestamp: datetime) -> int:
    return int((timestamp - datetime(1970, 1, 1)).total_seconds())


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Rows, schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_inputs(
    input_dir: Path,
    tables: Mapping[str, Rows],
    part: int = 0,
    only: Collection[str] = INPUT_SCHEMAS,
) -> str:
    """Write one Parquet file per input table in ``only`` (default: all), empty if no rows are given."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in only:
            pq.write_table(
                _to_arrow_table(tables.get(name, []), schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(input_dir)


def make_returning_user_tables(
    num_users: int, day: str = "2022-06-01"
) -> dict[str, Rows]:
    """Build input tables for ``num_users`` users who install, then return and purchase on ``day``."""
    returned_at = at(day)
    installed_at = at("2022-01-01")
    ids = [(f"u{i}", f"p{i}") for i in range(num_users)]
    event = (
        "US",
        str(returned_at),
        str(returned_at),
        "vungle_int",
        returned_at.date().replace(day=1),
    )
    record = (returned_at.date(), returned_at, "US", "organic", installed_at)
    return {
        "partners": [(1, "organic")],
        "users": [
            ("g0_as", user, player, installed_at, "US", 1) for user, player in ids
        ],
        "identities": [(user, "g0_as", player) for user, player in ids],
        "hidden_reinstalls": [("g0_as", user, *record) for user, _ in ids],
        "paid_reinstalls": [("g0_as", user, *event) for user, _ in ids],
        "activity_snapshots": [
            ("g0_as", user, 0, epoch_seconds(returned_at) + 3600) for user, _ in ids
        ],
        "purchases": [("g0_as", player, returned_at, 1.0) for _, player in ids],
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in decimals_to_doubles(df).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(input_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in ``input_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(sql)


def sql_rows(input_dir: str, sql: str) -> list[tuple]:
    """Run SQL and return its rows, resolving any dependencies in a leading ``-- uses:`` line."""
    return run_sql(input_dir, plain_sql.prepend_dependencies(sql)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that the columns and rows match the SQL result, and return the row count."""
    cursor = run_sql(input_dir, sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_same_rows(df, expected)
    return len(expected)


def assert_matches_definition(df: DataFrame, input_dir: str, name: str) -> int:
    return assert_matches_sql(df, input_dir, plain_sql.get_statement(name))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def hot_key_threshold(spark: SparkSession, threshold: int):
    """Temporarily use the hot-key plans for keys with more than ``threshold`` rows."""
    return configured(spark, {HOT_KEY_SETTING: threshold})


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_before_publishing(table: Table) -> Iterator[None]:
    """Make writes to ``table`` fail after writing all data files but before publishing them."""
    with mock.patch.object(table, "_publish", side_effect=Stopped):
        yield


def simulate_new_run() -> None:
    """Simulate a new process by clearing the record of load directories written by this run."""
    stored_tables._owned_loads.clear()


def selected_param_values(request, param_name: str) -> list:
    """Return the distinct values of a parameter across the requesting module's selected tests."""
    items = [item for item in request.session.items if item.path == request.path]
    values = [
        item.callspec.params.get(param_name)
        for item in items
        if hasattr(item, "callspec")
    ]
    return [value for value in dict.fromkeys(values) if value is not None]
