"""Versioned result tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite leaves the
table incomplete. Each write therefore goes to a new ``load=<id>`` folder and is then committed by
a small manifest file that lists the table's data folders::

    <table>/load=3f9c.../in_month=2023-08-01/part-....parquet
    <table>/_versions/0000000002.json

Readers see the previous version until the manifest exists. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recohort.operators.joins import empty_dataframe, splittable_join
from recohort.operators.skew import rebalance
from recohort.sources.catalog import create_or_replace_view
from recohort.sources.files import HadoopFileSystem, OwnedFolder
from recohort.sources.schemas import require_columns
from recohort.sources.scratch import scratch_path

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# In a keyed table, this column stores the number of the version that wrote each row.
_WRITTEN = "_written"

# ``tidy`` compacts a table once its load count exceeds this threshold.
MAX_LOADS = 8

Notes = Mapping[str, str | int]

# Load folders written by this run and not yet deleted, keyed by path.
_owned_loads: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table's folders and files.

    Attributes:
        partition: A low-cardinality partition column, such as month.
        derived_from: SQL expression for the partition column, if it is not in the table's schema.
        cluster_by: Columns whose equal values are co-located in one file, size permitting.
        sort_by: Sort columns within each file.
        key: Record key columns. Appended rows supersede all earlier rows with the same key.
    """

    partition: str | None = None
    derived_from: str | None = None
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()

    def partition_value(self) -> Column:
        return F.expr(self.derived_from or self.partition)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows`` as strings."""
        if not self.partition:
            return {""}
        values = rows.select(self.partition_value().cast("string")).distinct().collect()
        return {value or _NULL_PARTITION for (value,) in values}

    def write(self, rows: DataFrame, folder: str) -> None:
        partition_cols = [self.partition] if self.partition else []
        if self.derived_from:
            rows = rows.withColumn(self.partition, self.partition_value())
        if partition_cols or self.cluster_by:
            rows = rebalance(rows, *partition_cols, *self.cluster_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        rows.write.mode("append").partitionBy(*partition_cols).parquet(folder)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    layout: TableLayout = TableLayout()
    folders: Sequence[str] = ()
    notes: Notes = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> _Version:
        values = json.loads(text)
        schema = StructType.fromJson(values.pop("schema"))
        layout = TableLayout(**values.pop("layout"))
        return cls(schema=schema, layout=layout, **values)

    def loads(self) -> dict[str, list[str]]:
        """Group the data folders by load, oldest load first."""
        folders_by_load: dict[str, list[str]] = {}
        for folder in self.folders:
            folders_by_load.setdefault(folder.partition("/")[0], []).append(folder)
        return folders_by_load

    def current_rows(self, stored_df: DataFrame) -> DataFrame:
        """Filter out rows superseded by a later write with the same key."""
        if self.layout.key and len(self.loads()) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.layout.key).orderBy(F.desc(_WRITTEN))
            )
            stored_df = stored_df.withColumn("_age", version_rank).filter("_age = 1")
        return stored_df.select(self.schema.names)

    def folders_in(self, partitions: Collection[str]) -> list[str]:
        values = (
            unquote(folder.partition("/")[2].partition("=")[2])
            for folder in self.folders
        )
        return [
            folder for folder, value in zip(self.folders, values) if value in partitions
        ]


class Table:
    """A versioned Parquet table stored at ``path``.

    Each write may include commit metadata in ``notes``, such as a batch ID. Notes are committed
    atomically with the data, so after an interruption they show exactly which work completed.

    If ``name`` is set, a write also registers the table in the catalog as a view over its current
    files, available to any SQL client. All later writes keep that view up to date.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._naming = {"name": name} if name else {}
        self._known_number = 0

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str) -> Table:
        """Return a table at a new scratch path, for data that need not outlive the application."""
        return cls(spark, scratch_path(spark, name))

    def exists(self) -> bool:
        return self._latest_number() > 0

    def is_empty(self) -> bool:
        """Return whether the table has no data files, reading only the manifest."""
        return not self._current().folders

    @property
    def notes(self) -> Notes:
        """The commit metadata, with the latest value for each key."""
        return self._current(or_new=True).notes

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partition values."""
        version = self._current()
        folders = (
            version.folders if partitions is None else version.folders_in(partitions)
        )
        return version.current_rows(self._scan(version, folders))

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        version = self._current()
        return version.current_rows(
            self._scan(version, _affected_folders(version, rows))
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, using a null-safe semi join on its columns.

        For a keyed table, the join columns must be part of the key. Only matched rows are sorted.
        """
        version = self._current()
        stored_df = self._scan(version, _affected_folders(version, keys_df))
        matched_df = splittable_join(
            stored_df, keys_df.distinct(), keys_df.columns, "semi", nulls_match=True
        )
        return version.current_rows(matched_df)

    def create(self, schema: StructType, layout: TableLayout = TableLayout()) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_Version(schema=schema, layout=layout))

    def overwrite(
        self,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        notes: Notes | None = None,
    ) -> None:
        """Replace the table's rows, schema and layout. ``rows`` may come from the table itself."""
        empty_version = replace(
            self._current(or_new=True), schema=rows.schema, layout=layout, folders=()
        )
        self._add(empty_version, rows, notes)

    def append(self, rows: DataFrame, notes: Notes | None = None) -> None:
        """Append rows without rewriting existing files. Missing columns are read as null."""
        self._add(self._current(), rows, notes)

    def upsert(
        self, rows: DataFrame, keys_df: DataFrame, notes: Notes | None = None
    ) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``rows``.

        Only the partitions that the keys belong to are rewritten. ``keys_df`` is evaluated twice.
        """
        version = self._current()
        affected_folders = _affected_folders(version, keys_df)
        if affected_folders:
            require_columns(self.path, version.schema, rows.schema)
            stored_df = version.current_rows(self._scan(version, affected_folders))
            unmatched_df = splittable_join(
                stored_df, keys_df.distinct(), keys_df.columns, "anti", nulls_match=True
            )
            rows = unmatched_df.unionByName(rows, allowMissingColumns=True)
        self._add(_without_folders(version, affected_folders), rows, notes)

    def tidy(self) -> None:
        """Compact the latest loads if there are more than ``MAX_LOADS``, preserving the data.

        An older load is included only if it is no larger than all newer loads combined, so small
        batches do not trigger a rewrite of a large table.
        """
        version = self._current()
        loads = list(version.loads().values())
        if len(loads) <= MAX_LOADS:
            return
        sizes = [
            sum(self._files.size(f"{self.path}/{name}") for name in load)
            for load in loads
        ]
        start_index = MAX_LOADS - 1
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        folders_to_compact = [folder for load in loads[start_index:] for folder in load]
        compacted_df = version.current_rows(self._scan(version, folders_to_compact))
        self._add(_without_folders(version, folders_to_compact), compacted_df, None)

    def annotate(self, notes: Notes) -> None:
        """Commit ``notes`` as a metadata-only version."""
        version = self._current(or_new=True)
        self._publish(replace(version, notes={**version.notes, **notes}))

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List superseded or uncommitted load folders that no retained version references."""
        version_numbers = range(self._latest_number(), 0, -1)[:keep_versions]
        versions = [self._version(number) for number in version_numbers]
        referenced_loads = {load for version in versions for load in version.loads()}
        loads = [
            name for name in self._files.names(self.path) if name.startswith("load=")
        ]
        return [f"{self.path}/{name}" for name in loads if name not in referenced_loads]

    def free_replaced(self, keep_versions: int = 1) -> None:
        """Delete unreferenced load folders written by this run.

        Folders from earlier runs are never deleted. ``unused_folders`` lists them for whoever
        manages storage retention.
        """
        for path in self.unused_folders(keep_versions):
            if load := _owned_loads.pop(path, None):
                load.remove()

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*version.schema])
        if version.layout.key:
            schema.add(_WRITTEN, "integer")
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(schema.names)

    def _add(self, base: _Version, rows: DataFrame, notes: Notes | None) -> None:
        require_columns(self.path, base.schema, rows.schema)
        if base.layout.key:
            rows = rows.withColumn(_WRITTEN, F.lit(base.number + 1))
        load = self._files.new_folder(self.path, "load=")
        try:
            base.layout.write(rows, load.path)
        except Exception:
            load.remove()
            raise
        _owned_loads[load.path] = load
        folders = [*base.folders, *self._data_folders(load, base.layout)]
        self._publish(
            replace(base, folders=folders, notes={**base.notes, **(notes or {})})
        )

    def _data_folders(self, load: OwnedFolder, layout: TableLayout) -> list[str]:
        load_name = load.path.removeprefix(f"{self.path}/")
        if not layout.partition:
            return [load_name]
        return [
            f"{load_name}/{entry}"
            for entry in self._files.names(load.path)
            if "=" in entry
        ]

    def _publish(self, pending: _Version) -> None:
        version = replace(
            pending, number=pending.number + 1, notes=pending.notes | self._naming
        )
        name = version.notes.get("name")
        layout = version.layout
        if name and (layout.key or layout.partition and not layout.derived_from):
            raise ValueError(
                "A named table needs files that hold only whole and current rows"
            )
        self._files.create_text(self._version_path(version.number), version.to_json())
        if name:
            folders = [
                self._files.qualified(f"{self.path}/{folder}")
                for folder in version.folders
            ]
            create_or_replace_view(self.spark, name, version.schema, folders)

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _version(self, number: int) -> _Version:
        return _Version.from_json(self._files.read_text(self._version_path(number)))

    def _latest_number(self) -> int:
        """Return the latest version number. Numbers are contiguous, so one listing is enough."""
        if not self._known_number:
            names = self._files.names(f"{self.path}/_versions")
            self._known_number = sum(name.endswith(".json") for name in names)
        while self._files.exists(self._version_path(self._known_number + 1)):
            self._known_number += 1
        return self._known_number

    def _current(self, or_new: bool = False) -> _Version:
        number = self._latest_number()
        if not number and not or_new:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._version(number) if number else _Version()


def _without_folders(version: _Version, folders: Collection[str]) -> _Version:
    return replace(
        version, folders=[name for name in version.folders if name not in folders]
    )


def _affected_folders(version: _Version, keys_df: DataFrame) -> list[str]:
    return (
        version.folders_in(version.layout.partitions_of(keys_df))
        if version.folders
        else []
    )
