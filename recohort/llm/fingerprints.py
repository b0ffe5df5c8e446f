"""Locality-sensitive text fingerprints based on TLSH-style quartile digests (Oliver et al., 2013).

Byte triplets are hashed into buckets and counted. A fingerprint is a hexadecimal string of

* two digits for the logarithm of the text's length,
* two digits for the first and second quartiles of the counts, in fifteenths of the third, and
* two bits per bucket for the quartile that its count falls in.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.llm.tasks import apply_row_udf
from recohort.llm.texts import text_bytes

_BUCKET_BITS = 9
BUCKETS = 2**_BUCKET_BITS

# Offsets of a triplet's second and third bytes from its first. Adjacent bytes would mostly count
# a language's syllables, making all long texts in that language look similar.
TRIPLET_OFFSETS = ((2, 5), (3, 7), (4, 9), (5, 11))

_MAX_TRIPLET_OFFSET = max(third for _, third in TRIPLET_OFFSETS)
_LENGTH_STEP = 1.1
_HEADER_DIGITS = 4
_DIGITS_PER_WORD = 15
_LOW_BITS_MASK = 0x555555555555555
_BLOCK_SIZE = 2**16


def bucket_counts(text: bytes) -> np.ndarray:
    """Count the triplets in each bucket. Triplets start at every byte; the end is zero-padded."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _BLOCK_SIZE):
        size = min(_BLOCK_SIZE, len(text) - start)
        padded = text[start : start + size + _MAX_TRIPLET_OFFSET] + bytes(
            _MAX_TRIPLET_OFFSET
        )
        block = np.frombuffer(padded, np.uint8).astype(np.uint32)
        second_bytes = block << 8
        third_bytes = block << 16
        for salt, (second, third) in enumerate(TRIPLET_OFFSETS):
            hashes = (
                block[:size]
                | second_bytes[second:][:size]
                | third_bytes[third:][:size]
                | salt << 24
            )
            hashes *= 0x9E3779B1
            hashes = (hashes ^ hashes >> 15) * 0x85EBCA6B
            counts += np.bincount(hashes >> 32 - _BUCKET_BITS, minlength=BUCKETS)
    return counts


def digest(text: bytes) -> str:
    counts = bucket_counts(text)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    q1_ratio, q2_ratio = (15 * quartiles[:2] // max(quartiles[2], 1)).tolist()
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    log_length = int(math.log(len(text) + 1, _LENGTH_STEP))
    return f"{log_length:02x}{q1_ratio:x}{q2_ratio:x}{body.astype(np.uint8).tobytes().hex()}"


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of an entire text of any length. Null is treated as empty."""
    return apply_row_udf(digest, "string", text_bytes(text))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per input row, including null and duplicate ids."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _parse_hex_field(
    hex_digest: Column | str, start: Column | int, digits: int
) -> Column:
    return F.conv(F.substring(hex_digest, start + 1, digits), 16, 10).cast("long")


def _quartile_bitmasks(word: Column) -> list[Column]:
    """Return one bitmask per quartile, marking the buckets in ``word`` that exceed it."""
    high = F.shiftright(word, 1).bitwiseAND(_LOW_BITS_MASK)
    low = word.bitwiseAND(_LOW_BITS_MASK)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]


def _body_distance(left: Column | str, right: Column | str) -> Column:
    """Sum the per-bucket quartile differences, normalized by the distance expected by chance."""

    def parse_word_pair(start: Column) -> Column:
        return F.array(
            *[
                _parse_hex_field(column, start, _DIGITS_PER_WORD)
                for column in (left, right)
            ]
        )

    def accumulate_counts(acc: Column, pair: Column) -> Column:
        left_masks = _quartile_bitmasks(pair[0])
        right_masks = _quartile_bitmasks(pair[1])
        distance = sum(
            F.bit_count(a.bitwiseXOR(b)) for a, b in zip(left_masks, right_masks)
        )
        counts = [distance, *map(F.bit_count, left_masks + right_masks)]
        return F.array(*[acc[index] + count for index, count in enumerate(counts)])

    def normalize_distance(acc: Column) -> Column:
        count_pairs = [(acc[quartile], acc[quartile + 3]) for quartile in (1, 2, 3)]
        expected = sum(a + b - 2 * a * b / BUCKETS for a, b in count_pairs)
        return F.least(acc[0] / F.greatest(expected, F.lit(1)), F.lit(1))

    bounds = _HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 2 - 1, _DIGITS_PER_WORD
    word_pairs = F.transform(F.sequence(*map(F.lit, bounds)), parse_word_pair)
    return F.aggregate(
        word_pairs, F.array_repeat(F.lit(0), 7), accumulate_counts, normalize_distance
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score fingerprint similarity: 1 if equal, near 0 for unrelated texts, null if either is null.

    The chance-corrected bucket agreement is scaled down by the square root of the length ratio,
    with a small penalty for differences in the quartile ratios.
    """
    length_diff, q1_diff, q2_diff = (
        F.abs(_parse_hex_field(left, *field) - _parse_hex_field(right, *field))
        for field in ((0, 2), (2, 1), (3, 1))
    )
    header_similarity = F.pow(_LENGTH_STEP, -length_diff / 2) * (
        1 - (q1_diff + q2_diff) / 120
    )
    return (1 - _body_distance(left, right)) * header_similarity


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two fingerprints, from 0 to 1."""
    return 1 - fingerprint_similarity(left, right)
