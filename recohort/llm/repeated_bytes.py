"""Exact substring deduplication at the byte level, using suffix sorting.

A *window* is a suffix truncated to the minimum repeat length. One row per byte per round would be
dozens of times the corpus size, so the text is prefiltered before its suffixes are sorted, much as
in prefix-free parsing (Boucher et al., 2019):

* A window's *anchor* is its minimizer: the substring of a given length with the lowest hash. Equal
  windows have equal anchors. Adjacent windows with the same anchor form a *chunk*.
* Each distinct chunk is sorted once, at its first position. Every window in a later occurrence of
  the chunk is a duplicate.
* A chunk whose anchor is in no other distinct chunk cannot match anything else, and is skipped.

Prefiltering does not affect the result. It only reduces the number of suffixes in prefix doubling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.llm.suffix_ranks import POSITION_COLUMNS, expand_spans, rank_suffixes
from recohort.llm.tasks import apply_row_udf, stage_and_clean_shuffle
from recohort.llm.texts import (
    DOC_KEY,
    SPANS_SCHEMA,
    change_mask,
    spans_to_mask,
    uint64_windows,
    fold_windows,
    hash_strings,
    select_keyed_texts,
    mask_to_spans,
    mix_bits,
)
from recohort.operators.joins import union_by_name
from recohort.sources.scratch import release

# An anchor is a hot key if more than this many chunks share it within a few megabytes of text.
_HOT_ANCHOR_THRESHOLD = 8
_BLOCK_SIZE = 2**15
_LOW_32_MASK = np.uint64(2**32 - 1)


def _substring_hashes(text: bytes, width: int) -> np.ndarray:
    hashes = uint64_windows(text)[:-7].astype(np.uint64)
    current_width = 8
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        current_width = current_width + step
    return mix_bits(hashes)


def _chunk_block(
    length: int, anchor_bytes: int, block: bytes, is_candidate: np.ndarray
) -> tuple:
    """Group candidate windows into chunks and return their starts, sizes, anchors and hashes."""
    hashes = _substring_hashes(block, anchor_bytes)
    indexed_hashes = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = fold_windows(indexed_hashes, length - anchor_bytes + 1, np.minimum)
    boundaries = np.flatnonzero(change_mask(minimizers, is_candidate))
    starts = boundaries[is_candidate[boundaries]]
    stops = np.append(boundaries[1:], len(is_candidate))[is_candidate[boundaries]]
    spans = zip(starts.tolist(), (stops + length - 1).tolist())
    content_hashes = hash_strings([block[start:stop] for start, stop in spans])
    anchors = hashes[minimizers[starts] & _LOW_32_MASK]
    return starts, stops - starts, anchors.view(np.int64), content_hashes.view(np.int64)


def _salt_hot_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of chunks with hot anchors, and salts that spread them across partitions.

    One chunk per anchor stays unsalted, to signal to the unsalted partition that the anchor has
    chunks elsewhere.
    """
    _, first_indices, inverse_indices, counts = np.unique_all(anchors)
    is_hot = counts[inverse_indices] > _HOT_ANCHOR_THRESHOLD
    salts = is_hot * (anchors.sum() | 1)
    salts[first_indices] = 0
    return is_hot, salts


def _pieces(
    length: int, anchor_bytes: int, text: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    """Split the given spans of windows into chunks, reading only the bytes in those windows."""
    in_window = spans_to_mask(starts, stops + length - 1, len(text))
    is_candidate = spans_to_mask(starts, stops, len(text))[in_window][: 1 - length]
    positions = np.flatnonzero(in_window)
    text = np.frombuffer(text, np.uint8)[in_window].tobytes()
    blocks = []
    for offset in range(0, len(is_candidate), _BLOCK_SIZE):
        block = text[offset : offset + _BLOCK_SIZE + length - 1]
        chunk_starts, *columns = _chunk_block(
            length, anchor_bytes, block, is_candidate[offset : offset + _BLOCK_SIZE]
        )
        blocks.append((positions[offset + chunk_starts], *columns))
    chunk_starts, sizes, anchors, content_hashes = map(np.concatenate, zip(*blocks))
    yield chunk_starts, sizes, anchors, content_hashes, *_salt_hot_anchors(anchors)


def _find_duplicate_and_candidate_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted chunks to duplicates and first occurrences that may share their anchor."""
    for batch in batches:
        is_first = change_mask(batch["anchor"], batch["content"])
        is_duplicate = ~is_first & change_mask(*batch.select(POSITION_COLUMNS).columns)
        anchor_ids = np.cumsum(change_mask(batch["anchor"])) - 1
        is_shared = (
            np.bincount(anchor_ids, is_first) + np.bincount(anchor_ids, batch["is_hot"])
            > 1
        )
        # The first and last anchors may have more chunks in an adjacent batch.
        is_shared[[0, -1]] = True
        flagged = batch.select([*POSITION_COLUMNS, "size"]).append_column(
            "is_copy", pa.array(is_duplicate)
        )
        yield flagged.filter(is_duplicate | (is_first & is_shared[anchor_ids]))


def _collect_spans(size: Column | int) -> list[Column]:
    start = F.col("start")
    return [
        F.collect_list(start).alias("starts"),
        F.collect_list(start + size).alias("stops"),
    ]


def _prefilter_windows(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return each document's spans of known duplicate windows (``is_copy``) and windows to sort."""
    chunk_schema = "size int, anchor long, content long, is_hot boolean, salt long"
    chunks = expand_spans(texts, partial(_pieces, length, anchor_bytes), chunk_schema)
    chunks = chunks.repartition("anchor", "salt").drop("salt")
    flagged = chunks.sortWithinPartitions(
        "anchor", "content", *POSITION_COLUMNS
    ).mapInArrow(
        _find_duplicate_and_candidate_chunks,
        "doc long, version long, start int, size int, is_copy boolean",
    )
    by_document = flagged.repartition(*DOC_KEY).groupBy(*DOC_KEY, "is_copy")
    return stage_and_clean_shuffle(
        by_document.agg(*_collect_spans(F.col("size"))), "pieces"
    )


def _repeated_windows(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return each document's spans (``starts`` and ``stops``) of windows that occurred earlier."""
    n_windows = F.octet_length("text") - (length - 1)
    full_span = F.array(F.lit(0)).alias("starts"), F.array(n_windows).alias("stops")
    candidates = texts.filter(n_windows > 0).select(*DOC_KEY, "text", *full_span)
    duplicate_spans, staged = [], []
    for anchor_bytes in anchor_sizes:
        spans = _prefilter_windows(candidates, length, anchor_bytes)
        duplicate_spans.append(spans.filter("is_copy").drop("is_copy"))
        candidate_spans = spans.filter("not is_copy").drop("is_copy")
        candidates = stage_and_clean_shuffle(
            candidates.select(*DOC_KEY, "text").join(candidate_spans, DOC_KEY),
            "undecided",
        )
        release(*staged)
        staged = [candidates]

    duplicate_windows = (
        rank_suffixes(candidates, length).filter("later").repartition(*DOC_KEY)
    )
    release(*staged)
    duplicate_spans.append(duplicate_windows.groupBy(*DOC_KEY).agg(*_collect_spans(1)))
    merged_spans = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "stops")
    ]
    return union_by_name(duplicate_spans).groupBy(*DOC_KEY).agg(*merged_spans)


def _remove_spans(
    length: int, text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple:
    if not len(starts):
        return text, len(text), 0, []
    is_removed = spans_to_mask(starts, stops + length - 1, len(text))
    remaining_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
    return (
        remaining_bytes,
        len(text),
        len(text) - len(remaining_bytes),
        mask_to_spans(is_removed),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_fractions: Sequence[float] = (0.32, 0.9),
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also starts earlier.

    Occurrences are ordered by document id, then by offset, so the first one is kept. Substrings
    never cross document boundaries. The result has one row per input row: ``doc_id``, the ``kept``
    bytes, ``n_bytes``, ``n_removed`` and the ``removed`` spans. A span boundary may split a
    multi-byte character.

    One prefilter pass runs per entry of ``anchor_fractions``, with anchors of that fraction of
    ``min_bytes``. Short anchors produce fewer chunks, and long ones leave fewer suffixes to sort.
    With no entries, every suffix is sorted and the result is the same.

    Null text is treated as empty. Null ids sort last, rows that share an id are ordered by text
    hash, and duplicate rows count as one occurrence and get the same result. Other columns are
    ignored. Task memory is proportional to the task's longest text.
    """
    if min_bytes < 1 or not all(0 < fraction <= 1 for fraction in anchor_fractions):
        raise ValueError(
            "A repeat needs at least one byte, and its anchors must fit into it"
        )
    # Anchors are hashed eight bytes at a time, and shorter ones would not be selective anyway.
    anchor_sizes = [
        size
        for fraction in anchor_fractions
        if (size := round(fraction * min_bytes)) >= 8
    ]
    texts = select_keyed_texts(docs)
    with_spans = texts.join(
        _repeated_windows(texts, min_bytes, anchor_sizes), DOC_KEY, "left"
    )
    result_schema = f"kept binary, n_bytes long, n_removed long, removed {SPANS_SCHEMA}"
    result = apply_row_udf(
        partial(_remove_spans, min_bytes), result_schema, "text", "starts", "stops"
    )
    return with_spans.select("doc_id", result.alias("cut")).select("doc_id", "cut.*")
