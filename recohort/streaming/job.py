"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recohort.operators.joins import empty_dataframe
from recohort.plans.dataset import Dataset
from recohort.sources.scratch import scratch_scope
from recohort.sources.table import Table


class StreamJob(ABC):
    """Merge a file stream into tables in the ``output`` directory, one micro-batch at a time.

    Feed rows can arrive weeks late and must not be dropped, so there is no watermark and Spark's
    state store could never evict a key. State is kept in the output tables instead. Each batch is
    committed with its batch ID, so a batch replayed after a restart is not applied twice.
    """

    def __init__(
        self, data: Dataset, output: str, files_per_batch: int | None = None
    ) -> None:
        self.data = data
        self.output = output
        self._files_per_batch = files_per_batch

    @cached_property
    def table(self) -> Table:
        """The result table maintained by this job."""
        return self._open("result")

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame with all stateless transformations applied."""

    @abstractmethod
    def prepare(self, empty_df: DataFrame) -> None:
        """Create any missing tables. ``empty_df`` is an empty batch with the source schema."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``.

        Without an interval, process all available files and then stop.
        """
        source = self.source()
        self.prepare(empty_dataframe(self.data.spark, source.schema))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = source.writeStream.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.foreachBatch(self._merge_in_scope).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the result table."""
        self.start().awaitTermination()
        return self.table.read()

    def _stream(self, name: str) -> DataFrame:
        return self.data.inputs.stream(name, self._files_per_batch)

    def _open(self, name: str) -> Table:
        return Table(self.data.spark, f"{self.output}/{name}")

    def _merge_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.data.spark):
            self.merge(batch_df, batch_id)
