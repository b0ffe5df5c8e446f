"""Test exact deduplication against a reference that groups by full text."""

from __future__ import annotations

import pytest

from recohort.llm.exact_copies import (
    BITMAP_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from recohort.llm.queries import exact_copy_report
from tests.llm.corpora import assert_query_matches_sql, documents, make_duplicate_corpus
from tests.support import assert_same_rows, physical_plan

LONG_TEXT = "x" * 1_000_000
ROWS = [
    *make_duplicate_corpus(seed=1),
    *enumerate(
        [LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "a", "Word", "word ", "é", "ab"],
        6000,
    ),
    *[
        (None, "word"),
        (None, "only nulls"),
        (None, "only nulls"),
        (7000, "twice"),
        (7000, "twice"),
    ],
]


def ids_with_text(text: str | None) -> list[int | None]:
    """Return the IDs of rows with this text, sorted so the ID retained by deduplication is last."""
    ids = [doc_id for doc_id, row_text in ROWS if (row_text or "") == (text or "")]
    return sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))


@pytest.mark.parametrize("bitmap_words", [1, BITMAP_WORDS])
def test_groups_match_brute_force_regardless_of_bitmap_saturation(spark, bitmap_words):
    groups = [(doc_id, ids_with_text(text)) for doc_id, text in ROWS]
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1]) for doc_id, ids in groups
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), bitmap_words=bitmap_words),
        expected,
    )


def test_deduplication_keeps_one_row_per_text_without_python_udfs(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and "Python" not in physical_plan(
        deduped_df
    )
    expected = {(ids_with_text(text)[-1], text or "") for _, text in ROWS}
    assert_same_rows(
        [(row.doc_id, row.text or "") for row in deduped_df.collect()], list(expected)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_report_matches_reference_sql(spark, corpus):
    assert_query_matches_sql(exact_copy_report, spark, corpus)
