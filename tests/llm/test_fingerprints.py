"""Test fingerprint bucket counts and similarity scores against brute-force references."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import pytest

from recohort.llm import fingerprints
from recohort.llm.fingerprints import BUCKETS, TRIPLET_OFFSETS, digest
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    make_duplicate_corpus,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows


def decode_quartiles(fingerprint: str) -> list[int]:
    return [
        quartile for digit in fingerprint[4:] for quartile in divmod(int(digit, 16), 4)
    ]


def similarity_scores(spark, pairs: list[tuple]) -> list[float | None]:
    scores_df = make_dataframe(spark, pairs, "one string, other string").select(
        fingerprints.fingerprint_similarity("one", "other")
    )
    return [score for (score,) in collect_rows(scores_df)]


@pytest.mark.parametrize("words", [0, 1, 30, 10_000])
def test_bucket_counts_match_brute_force(words):
    text = generate_text(Random(words), words, "fr").encode()
    counts = [0] * BUCKETS
    padded = text + bytes(20)
    for pos, (salt, (second, third)) in product(
        range(len(text)), enumerate(TRIPLET_OFFSETS)
    ):
        triplet = bytes([padded[pos], padded[pos + second], padded[pos + third], salt])
        hashed = int.from_bytes(triplet, "little") * 0x9E3779B1 % 2**32
        counts[(hashed ^ hashed >> 15) * 0x85EBCA6B % 2**32 * BUCKETS >> 32] += 1
    assert fingerprints.bucket_counts(text).tolist() == counts

    bounds = [sorted(counts)[BUCKETS * quartile // 4 - 1] for quartile in (1, 2, 3)]
    assert decode_quartiles(digest(text)) == [
        sum(count > bound for bound in bounds) for count in counts
    ]


def test_similarity_matches_brute_force(spark):
    def expected_similarity(left: str, right: str) -> float:
        left_quartiles = decode_quartiles(left)
        right_quartiles = decode_quartiles(right)
        distance = sum(abs(a - b) for a, b in zip(left_quartiles, right_quartiles))
        quartile_pairs = product(range(4), repeat=2)
        baseline_distance = (
            sum(
                abs(i - j) * left_quartiles.count(i) * right_quartiles.count(j)
                for i, j in quartile_pairs
            )
            / BUCKETS
        )
        fields = slice(2), slice(2, 3), slice(3, 4)
        length_diff, *ratio_diffs = (
            abs(int(left[field], 16) - int(right[field], 16)) for field in fields
        )
        return (
            max(1 - distance / max(baseline_distance, 1), 0)
            * 1.1 ** (-length_diff / 2)
            * (1 - sum(ratio_diffs) / 120)
        )

    digests = [
        digest((text or "").encode())
        for _, text in make_duplicate_corpus(seed=1)[20:35]
    ]
    pairs = list(product(digests, repeat=2))
    assert similarity_scores(spark, pairs) == pytest.approx(
        [expected_similarity(*pair) for pair in pairs]
    )
    assert similarity_scores(
        spark, [(digest(b""), digest(b"")), (digests[0], None)]
    ) == [1, None]


def test_similarity_decreases_with_more_edits(spark):
    rng = Random(2)
    text = generate_text(rng, 200)
    variants = [
        replace_random_words(rng, text, n_edits) for n_edits in (0, 2, 20, 80)
    ] + [generate_text(rng, 200, "de")]
    scores = similarity_scores(
        spark,
        [(digest(text.encode()), digest(variant.encode())) for variant in variants],
    )
    assert (
        scores[0] == 1
        and scores[-1] < 0.2
        and all(previous > current for previous, current in pairwise(scores))
    )


def test_fingerprints_full_text_of_every_row(spark):
    long_text = generate_text(Random(3), 1000) * 200
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (4, long_text),
        (5, long_text + "z" * 5000),
    ]
    expected = [(doc_id, digest((text or "").encode())) for doc_id, text in rows]
    assert_same_rows(
        fingerprints.fingerprint_documents(documents(spark, rows)), expected
    )
    assert expected[-1][1] != expected[-2][1]
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []
