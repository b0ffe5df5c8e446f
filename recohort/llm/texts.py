"""Shared helpers for document keys, text bytes and sliding-window hashes.

A document table has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Words are delimited by ASCII whitespace, matching ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key for joining intermediate results back to their documents.
DOC_KEY = ["doc", "version"]

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"

# Odd constants with well-distributed bits. Each defines a separate hash family.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Build the ``DOC_KEY`` columns, which are never null.

    The key orders documents by id, nulls last. Rows that share an id are distinguished by a hash of
    their text, so only rows with the same id and text have the same key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_id.alias("doc"), F.xxhash64(text_bytes()).alias("version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``DOC_KEY`` columns and ``text`` as bytes."""
    return docs.select("doc_id", *key_columns(), text_bytes().alias("text"))


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def uint64_windows(text: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian integer, zero-padding the end."""
    return np.ndarray(len(text), ">u8", text + bytes(8), strides=(1,))


def mix_bits(
    values: np.ndarray, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * multiplier


def fold_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(
    hashes: np.ndarray, width: int, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Return a signed 64-bit hash per window of ``width`` hashes; empty if there are fewer."""
    folded = fold_windows(
        hashes, width, lambda left, right: mix_bits(left, multiplier) + right
    )
    return mix_bits(folded, multiplier).view(np.int64)


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Convert spans to a boolean mask of length ``size``. Spans may overlap and be unsorted."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and stop of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def change_mask(*columns) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first is always flagged."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in map(np.asarray, columns):
        changed[1:] |= column[1:] != column[:-1]
    return changed
