"""Readers for the raw tables in an input folder."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from recohort.session import run_concurrently
from recohort.sources.files import HadoopFileSystem
from recohort.sources.schemas import INPUT_SCHEMAS, INT, LONG, TIME, require_columns

# Maps each reinstall feed's short name to its input table.
FEEDS = {
    "paid": "paid_reinstalls",
    "organic": "organic_reinstalls",
    "retargeting": "retargeting_conversions",
}

# Maps each table of return records delivered by upstream teams to its return type.
UPSTREAM_RETURNS = {
    "hidden_reinstalls": "hidden",
    "reengagements_attributed": "re-engagement",
    "reengagements_direct": "re-engagement",
}

# Read timestamps as UTC. Widen ints, since Spark infers 32-bit partition values when they fit.
_READ_TYPE_OVERRIDES = {TimestampType(): TIME, INT: LONG}


@dataclass(frozen=True)
class InputTables:
    """Reader for a folder that stores each table as a ``<name>.parquet`` file or subfolder."""

    spark: SparkSession
    folder: str
    _unchecked: set[str] = field(default_factory=set, init=False, compare=False)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        self._unchecked.add(name)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, applying the type overrides."""
        fields = [
            StructField(
                column.name, _READ_TYPE_OVERRIDES.get(column.dataType, column.dataType)
            )
            for column in self.spark.read.parquet(self.path(name)).schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(self.path(name))

    def check(self, *names: str) -> None:
        """Validate the tables' file schemas; a plain read would fill missing columns with nulls."""
        dfs = run_concurrently(
            self.spark, *[partial(self.as_delivered, name) for name in names]
        )
        for name, df in zip(names, dfs, strict=True):
            require_columns(name, df.schema, INPUT_SCHEMAS[name])

    def check_opened(self) -> None:
        """Validate the tables opened since the last call. Jobs call this before publishing."""
        if names := sorted(self._unchecked):
            self.check(*names)
            self._unchecked.difference_update(names)

    def fingerprint(self) -> int | None:
        """Return a metadata hash that changes when an input file is added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path(name) for name in INPUT_SCHEMAS])
        return files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source with its declared schema."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # By default, the file source skips files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if HadoopFileSystem(self.spark, self.folder).is_file(self.path(name)):
            # The file source accepts a folder or a glob pattern, but not a single file path.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return reader.parquet(self.path(name))
