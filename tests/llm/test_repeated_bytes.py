"""Test suffix ranking and byte-level deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recohort.llm.queries import repeated_byte_report
from recohort.llm.repeated_bytes import remove_repeated_bytes
from recohort.llm.suffix_ranks import rank_suffixes
from recohort.llm.texts import select_keyed_texts
from tests.llm.corpora import documents, generate_text, make_duplicate_corpus
from tests.support import assert_same_rows, configured

# Force tied suffixes to span many task and Arrow batch boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if data[pos : pos + window_size] in seen:
                removal_mask[pos : pos + window_size] = b"\1" * window_size
            seen.add(data[pos : pos + window_size])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append((doc_id, retained_bytes, len(data), sum(removal_mask), spans))
    return results


def run_byte_deduplication(spark, rows: list[tuple], *settings) -> list[tuple]:
    results = remove_repeated_bytes(documents(spark, rows), *settings).collect()
    return [(*row[:4], list(map(tuple, row.removed))) for row in results]


@pytest.mark.parametrize("settings", [(100,), (100, ()), (37, (0.5,)), (3,)], ids=str)
def test_matches_brute_force_with_and_without_prefiltering(spark, settings):
    rows = make_duplicate_corpus(seed=settings[0])
    with configured(spark, SMALL_BATCH_CONF):
        assert_same_rows(
            run_byte_deduplication(spark, rows, *settings),
            brute_force(rows, settings[0]),
        )


def test_suffix_ranks_follow_lexicographic_byte_order(spark):
    rng = Random(1)
    text = ("".join(rng.choices("aé", k=200)) * 3 + "a" * 900).encode()
    span_columns = {
        "starts": F.array(F.lit(0)),
        "stops": F.array(F.lit(len(text) - 20)),
    }
    texts_df = select_keyed_texts(documents(spark, [(1, text.decode())])).withColumns(
        span_columns
    )
    with configured(spark, SMALL_BATCH_CONF):
        ranked = (
            rank_suffixes(texts_df, 21, seed_bytes=3).orderBy("rank", "start").collect()
        )
    assert len(ranked) > 1500
    for left, right in pairwise(ranked):
        left_prefix, right_prefix = (
            text[row.start : row.start + 21] for row in (left, right)
        )
        assert (
            left_prefix <= right_prefix
            and (left_prefix == right_prefix)
            == (left.rank == right.rank)
            == right.later
        )


def test_handles_null_and_shared_ids_duplicate_rows_boundaries_and_long_texts(spark):
    rng = Random(2)
    passage = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 50)
    long_text = generate_text(rng, 80_000)
    rows = [
        (None, f"a {passage}"),
        (None, generate_text(rng, 50)),
        (1, duplicate_text),
        (1, generate_text(rng, 60)),
    ]
    rows += [
        (2, f"{long_text} {passage}"),
        (3, long_text[499_900:500_200]),
        (4, "z" * 20_000),
    ]
    rows += [(5, passage[:99]), (6, passage[99:190]), (7, passage[5:105])]
    expected = brute_force(rows, 100)
    assert_same_rows(
        run_byte_deduplication(spark, [*rows, (1, duplicate_text)]),
        [*expected, expected[0]],
    )


def test_handles_skewed_passage_first_seen_in_another_task(spark):
    rng = Random(3)
    passage = generate_text(rng, 30)
    texts = [generate_text(rng, 30) for _ in range(400)]
    texts[50], texts[200:] = passage, [
        f"{generate_text(rng, 2)} {passage} {n % 3}" for n in range(200)
    ]
    rows = list(enumerate(texts))
    with configured(spark, SMALL_BATCH_CONF):
        assert_same_rows(run_byte_deduplication(spark, rows), brute_force(rows, 100))


def test_empty_input_returns_no_rows(spark):
    assert run_byte_deduplication(spark, []) == []


def test_report_matches_brute_force(spark, corpus):
    table = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(retained_bytes).hexdigest())
        for doc_id, retained_bytes, n_bytes, n_removed, spans in brute_force(
            zip(table["doc_id"], table["text"]), 100
        )
    ]
    assert_same_rows(repeated_byte_report(spark, corpus), expected)
