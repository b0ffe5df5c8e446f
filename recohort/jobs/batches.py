"""Apply a numbered batch of changes to multiple tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from recohort.sources.scratch import scratch_scope
from recohort.sources.table import Notes, Table

TableWrite = tuple[Table, Callable[[Notes], None]]


def get_last_batch_id(table: Table) -> int:
    """Return the id of the last batch committed to the table, or -1 if there is none."""
    return table.notes.get("batch", -1)


def apply_batch_idempotently(batch_id: int, *writes: TableWrite) -> None:
    """Run the writes in order, skipping tables that have already committed this batch.

    Each write must commit the ``Notes`` metadata it receives. Batch ids must increase, and an
    interrupted batch must be retried before a later one is applied.
    """
    last_batch_ids = [get_last_batch_id(table) for table, _ in writes]
    if last_batch_ids[-1] < last_batch_ids[0] < batch_id:
        raise ValueError(
            f"Batch {last_batch_ids[0]} was left unfinished; apply it again first"
        )
    for (table, write), last_batch_id in zip(writes, last_batch_ids):
        if last_batch_id < batch_id:
            with scratch_scope(table.spark):
                write({"batch": batch_id})
            table.tidy()
            # Retain the previous version for in-flight readers.
            table.free_replaced(keep_versions=2)
