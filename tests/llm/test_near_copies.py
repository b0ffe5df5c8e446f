"""Test sketches against exact Jaccard similarity and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from recohort.llm.components import link_components
from recohort.llm.hyperminhash import HyperMinHash
from recohort.llm.near_copies import drop_near_duplicates, find_near_duplicates
from recohort.llm.queries import near_copy_report
from tests.llm.corpora import (
    assert_query_matches_sql,
    documents,
    replace_random_words,
    generate_text,
    make_duplicate_corpus,
)
from tests.support import assert_same_rows, make_dataframe

SKETCHER = HyperMinHash()


def sketches(
    rng: np.random.Generator, n_shared: int, n_exclusive: int
) -> list[np.ndarray]:
    hashes = rng.integers(-(2**63), 2**63, n_shared + 2 * n_exclusive)
    return [
        SKETCHER.registers(subset)
        for subset in (hashes[: n_shared + n_exclusive], hashes[n_exclusive:])
    ]


@pytest.mark.parametrize("shared, own", [(6, 1), (60, 30), (3000, 500), (0, 20_000)])
def test_jaccard_estimate_is_unbiased(shared, own):
    rng, size = np.random.default_rng(1), shared + own
    estimates = [
        SKETCHER.similarity(*sketches(rng, shared, own), size, size)[0]
        for _ in range(300)
    ]
    assert np.mean(estimates) == pytest.approx(
        shared / (size + own), abs=0.01 if shared else 1e-4
    )


@pytest.mark.parametrize("own", [1, 10, 200])
def test_pairs_at_threshold_share_an_lsh_band(own):
    rng = np.random.default_rng(2)
    pairs = (map(SKETCHER.band_keys, sketches(rng, 6 * own, own)) for _ in range(1000))
    shared_bands = [np.count_nonzero(left == right) for left, right in pairs]
    assert min(shared_bands) > 0
    assert np.mean(shared_bands) == pytest.approx(
        SKETCHER.bands * 0.75**SKETCHER.rows, rel=0.05
    )


def test_connected_components_merge_across_tasks(spark):
    chains = [
        Random(start).sample(range(start, start + 40), 40) for start in (0, 100, 200)
    ]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    actual = link_components(
        make_dataframe(spark, edges, "one long, other long"), links_per_task=50
    ).collect()
    assert len(actual) == 120 and len({component for _, component in actual}) == 3
    assert all(node // 100 == component // 100 for node, component in actual)


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[pos : pos + 5] for pos in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def make_near_threshold_corpus() -> list[tuple]:
    rng = Random(3)
    base_text = generate_text(rng, 120)
    chain_words = generate_text(rng, 400).split()
    words = generate_text(rng, 104).split()
    texts = [replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(part) for part in (words, words[:79], words[26:])]
    texts += [
        "Few Words",
        "few\twords",
        "words few",
        "ÉTÉ",
        "été",
        "a b c d e",
        "a b c d e f",
    ]
    return [
        *make_duplicate_corpus(seed=3),
        *zip(rng.sample(range(6000, 7000), len(texts)), texts),
    ]


# With one register per band, buckets contain many unrelated nodes, so comparing with the bucket representative finds few matches.
@pytest.mark.parametrize(
    "sketcher", [SKETCHER, HyperMinHash(bands=12, rows=1)], ids=["fine", "coarse"]
)
def test_groups_match_brute_force(spark, sketcher):
    rows = make_near_threshold_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), sketcher=sketcher),
        brute_force(rows),
    )


def test_deduplication_handles_null_and_shared_ids_duplicate_rows_and_long_texts(spark):
    rng = Random(4)
    long_text = generate_text(rng, 100_000)
    short_text = generate_text(rng, 90)
    duplicate_text = generate_text(rng, 50)
    expected = [
        (1, long_text),
        (3, short_text),
        (3, "same id"),
        (None, "no id"),
        (5, duplicate_text),
        (6, None),
        (7, ""),
    ]
    duplicates = [
        (2, replace_random_words(rng, long_text, 50)),
        (None, replace_random_words(rng, short_text, 1)),
        (5, duplicate_text),
    ]
    docs_df = documents(spark, duplicates + expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, corpus):
    assert_query_matches_sql(near_copy_report, spark, corpus)
