"""Removal of repeated word sequences, using difference-cover sampling.

A difference cover is a set of residues whose pairwise differences include every value modulo a
period. Wherever two occurrences of a passage start, both therefore reach a covered position at the
same word offset, within one period. It is enough to hash a short *anchor* at covered positions
only. Repeated anchors are then extended to the full windows they can represent, and only those
windows are compared.

Occurrences are never joined pairwise. Both steps count hashes and join only the unique ones back to
their documents. Even a passage in a third of the corpus is thus one row per task in each shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recohort.llm.tasks import stage_and_clean_shuffle, iter_slices
from recohort.llm.texts import (
    DOC_KEY,
    HASH_MULTIPLIERS,
    SPANS_SCHEMA,
    fold_windows,
    select_keyed_texts,
    mask_to_spans,
    window_hashes,
)
from recohort.llm.words import Words

# Perfect difference sets by period: every non-zero difference arises in exactly one way.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# A longer period needs fewer anchors, but makes them shorter and more likely to match by chance.
_MIN_ANCHOR_SHARE = 0.4

# Process texts in slices of this size so that their arrays fit in the CPU cache.
_SLICE_BYTES = 250_000


class _DifferenceCover:
    """Per-slice hashing and removal steps for a given window size in words."""

    def __init__(self, window_words: int) -> None:
        max_period = window_words + 1 - _MIN_ANCHOR_SHARE * window_words
        self.window = window_words
        self.period = max(
            period for period in DIFFERENCE_COVERS if period <= max_period
        )
        self.anchor = window_words - self.period + 1
        self.in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])

    def _anchored(self, words: Words) -> np.ndarray:
        """Return a mask of words that start an anchor. Texts shorter than a window have none."""
        in_bounds = (words.left >= self.anchor) & (
            words.position + words.left >= self.window
        )
        return in_bounds & self.in_cover[words.position % self.period]

    def _candidates(self, words: Words, unique_anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of words that start a window containing a repeated anchor."""
        is_repeated_anchor = self._anchored(words) & ~words.listed(unique_anchors)
        has_repeated_anchor = fold_windows(
            np.pad(is_repeated_anchor, (0, self.period - 1)), self.period, np.logical_or
        )
        return has_repeated_anchor & (words.left >= self.window)

    def anchors(self, batch: pa.RecordBatch, words: Words) -> list:
        starts = np.flatnonzero(self._anchored(words))
        return [
            *_word_locations(batch, words, starts),
            window_hashes(words.hashes(), self.anchor)[starts],
        ]

    def extensions(self, batch: pa.RecordBatch, words: Words) -> list:
        starts = np.flatnonzero(self._candidates(words, batch["lone_anchors"]))
        hashes = words.hashes()
        high, low = (
            window_hashes(hashes, self.window, multiplier)[starts]
            for multiplier in HASH_MULTIPLIERS
        )
        return [*_word_locations(batch, words, starts), high, low >> 32]

    def cut(self, batch: pa.RecordBatch, words: Words) -> list:
        is_repeated = self._candidates(words, batch["lone_anchors"])
        is_repeated &= ~words.listed(batch["lone_windows"])
        is_removed = fold_windows(
            np.pad(is_repeated, (self.window - 1, 0)), self.window, np.logical_or
        )
        n_removed = np.bincount(words.owner[is_removed], minlength=len(batch))
        texts = list(words.texts)
        spans = [[]] * len(batch)
        for doc_index in np.flatnonzero(n_removed).tolist():
            doc_mask = is_removed[words.of_text(doc_index)]
            texts[doc_index], spans[doc_index] = words.joined(
                doc_index, ~doc_mask
            ), mask_to_spans(doc_mask)
        return [batch["doc_id"], texts, words.counts, n_removed, spans]


def _word_locations(batch: pa.RecordBatch, words: Words, starts: np.ndarray) -> list:
    """Return the ``DOC_KEY`` and position within the document of each given word."""
    return [
        *batch.select(DOC_KEY).take(words.owner[starts]).columns,
        words.position[starts],
    ]


def _map_slices(
    texts: DataFrame, func: Callable, id_columns: list[str], value_schema: str
) -> DataFrame:
    """Map ``func`` over each slice and its words, producing ``id_columns`` and ``value_schema``."""
    schema = StructType(
        [*texts.select(*id_columns).schema, *StructType.fromDDL(value_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            yield pa.record_batch(func(rows, Words(rows["text"])), schema=arrow_schema)

    return texts.mapInArrow(process_batches, schema)


def _unique_hash_starts(hashes: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's start positions whose hash occurs exactly once."""
    position_columns = [*DOC_KEY, "start"]
    by_hash = hashes.groupBy(*hashes.drop(*position_columns).columns)
    hash_counts = by_hash.agg(
        F.count("*").alias("times"),
        *[F.max(name).alias(name) for name in position_columns],
    )
    # Shuffle first: a task holds few starts per document, so map-side aggregation would not help.
    unique_starts = (
        hash_counts.where("times = 1").select(*position_columns).repartition(*DOC_KEY)
    )
    return stage_and_clean_shuffle(
        unique_starts.groupBy(*DOC_KEY).agg(
            F.collect_list("start").alias(output_column)
        ),
        output_column,
    )


def remove_repeated_words(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Windows are compared by a
    96-bit hash, without normalizing words. The result has one row per input row: ``doc_id``, the
    remaining ``text`` with each word's trailing whitespace preserved, ``n_words``, ``n_removed``
    and the ``removed`` spans of word positions.

    Null text is treated as empty, and a text shorter than a window is unchanged. Ids may be null or
    duplicated; a duplicate row counts as another occurrence of its text. Other columns are ignored.
    Task memory is proportional to the task's longest text.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    cover = _DifferenceCover(window_words)
    texts = select_keyed_texts(docs)

    anchors = _map_slices(texts, cover.anchors, DOC_KEY, "start int, hash long")
    texts = texts.join(_unique_hash_starts(anchors, "lone_anchors"), DOC_KEY, "left")

    windows = _map_slices(
        texts, cover.extensions, DOC_KEY, "start int, high long, low int"
    )
    texts = texts.join(_unique_hash_starts(windows, "lone_windows"), DOC_KEY, "left")

    result_schema = f"text binary, n_words long, n_removed long, removed {SPANS_SCHEMA}"
    result = _map_slices(texts, cover.cut, ["doc_id"], result_schema)
    return result.withColumn("text", F.col("text").cast("string"))
