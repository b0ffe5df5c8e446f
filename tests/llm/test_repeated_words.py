"""Test repeated passage removal against brute-force word n-gram counts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from recohort.llm.queries import repeated_word_report
from recohort.llm.repeated_words import DIFFERENCE_COVERS, remove_repeated_words
from tests.llm.corpora import (
    assert_query_matches_sql,
    documents,
    generate_text,
    make_duplicate_corpus,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    doc_words = [tuple((text or "").encode().split()) for _, text in rows]
    window_starts = [range(len(words) - width + 1) for words in doc_words]
    ngram_counts = Counter(
        words[pos : pos + width]
        for words, starts in zip(doc_words, window_starts)
        for pos in starts
    )
    results = []
    for (doc_id, _), words, starts in zip(rows, doc_words, window_starts):
        duplicate_starts = [
            pos for pos in starts if ngram_counts[words[pos : pos + width]] > 1
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(width)
        }
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((doc_id, retained_words, len(words), len(removed_positions)))
    return results


def assert_matches_brute_force(spark, rows: list[tuple], width: int) -> None:
    actual = remove_repeated_words(documents(spark, rows), width).collect()
    actual = [
        (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
        for row in actual
    ]
    assert_same_rows(actual, brute_force(rows, width))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [1, 12, 35])
def test_matches_brute_force(spark, width):
    assert_matches_brute_force(spark, make_duplicate_corpus(seed=width), width)


def test_detects_single_window_match_at_every_alignment(spark):
    rng, texts = Random(1), []
    for left_offset in range(21):
        for right_offset in range(21):
            passage = generate_text(rng, 35 if left_offset or right_offset else 34)
            texts += [
                f"{generate_text(rng, left_offset)} {passage} end",
                f"{generate_text(rng, right_offset)} {passage}",
            ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)


def test_handles_null_and_shared_ids_duplicate_rows_and_long_texts(spark):
    rng = Random(2)
    passage = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 50)
    long_text = generate_text(rng, 100_000)
    rows = [
        (None, f"a {passage}"),
        (None, generate_text(rng, 50)),
        (1, duplicate_text),
        (1, duplicate_text),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (1, generate_text(rng, 60)), (2, f"{long_text} {passage} end")],
        35,
    )


def test_preserves_line_breaks_in_remaining_text(spark):
    deduped_df = remove_repeated_words(
        documents(spark, [(1, "x\ny a b c z\n\nw"), (2, "a b c")]), 3
    )
    assert sorted(collect_rows(deduped_df)) == [
        (1, "x\ny z\n\nw", 7, 3, [(2, 5)]),
        (2, "", 3, 3, [(0, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, corpus):
    assert_query_matches_sql(repeated_word_report, spark, corpus)
