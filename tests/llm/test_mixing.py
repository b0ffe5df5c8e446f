"""Test token budgets against hand-computed cases and greedy allocation, and mixing against a sort-based reference."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from recohort.llm.mixing import MixConfig, leaf_budgets, mix_sources
from tests.llm.corpora import documents
from tests.support import assert_same_rows, physical_plan, collect_rows

RECIPE = MixConfig(
    domains={"web": ["crawl", "forum"], "books": ["novels"]},
    domain_weights={"web": 3, "books": 1},
    language_weights={"en": 2, "de": 1},
    source_weights={"spam": 0},
    tokens=1200,
)


def budgets(
    spark, token_counts: dict[tuple[str, str], int], config: MixConfig = RECIPE
) -> list[int]:
    docs_df = documents(
        spark, [(0, "w " * size, *leaf) for leaf, size in token_counts.items()]
    )
    budget_by_leaf = {
        (row.lang, row.source): row.budget
        for row in leaf_budgets(docs_df, config).collect()
    }
    return [budget_by_leaf.get(leaf, 0) for leaf in token_counts]


@pytest.mark.parametrize(
    "sizes, expected",
    [
        pytest.param((9000, 9000, 9000, 9000), [300, 300, 300, 300], id="no shortage"),
        pytest.param(
            (9000, 100, 9000, 9000), [500, 100, 300, 300], id="a source fills in"
        ),
        pytest.param(
            (200, 100, 9000, 9000), [200, 100, 600, 300], id="a language fills in"
        ),
        pytest.param((200, 100, 50, 9000), [200, 100, 50, 850], id="a domain fills in"),
        pytest.param((200, 100, 50, 10), [200, 100, 50, 10], id="nothing is left"),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, sizes, expected
):
    leaves = [
        ("en", "crawl"),
        ("en", "forum"),
        ("de", "crawl"),
        ("en", "novels"),
        ("en", "spam"),
    ]
    assert budgets(spark, dict(zip(leaves, [*sizes, 9000]))) == [*expected, 0]


def test_sibling_budgets_match_greedy_token_allocation(spark):
    rng = Random(1)
    weights = {f"s{i}": rng.uniform(0.1, 5) for i in range(30)}
    sizes = {source: rng.randint(1, 400) for source in weights}
    allocated = Counter()
    for _ in range(7001):
        eligible_sources = [
            source for source in weights if allocated[source] < 2 * sizes[source]
        ]
        allocated[
            min(
                eligible_sources,
                key=lambda source: (allocated[source] + 0.5) / weights[source],
            )
        ] += 1
    config = MixConfig(source_weights=weights, tokens=7001, max_epochs=2)
    actual = budgets(
        spark, {("en", source): size for source, size in sizes.items()}, config
    )
    assert sum(actual) == 7001 and actual == pytest.approx(
        [allocated[source] for source in sizes], abs=1
    )


def test_fills_leaf_budgets_in_epoch_and_seeded_hash_order(spark):
    rng = Random(2)
    config = replace(RECIPE, tokens=None, corpus_share=0.9, max_epochs=3, seed=7)
    sources = rng.choices(
        ["crawl", "forum", "novels", "spam", None], (30, 3, 1, 1, 1), k=40_000
    )
    rows = [
        (doc_id, rng.choice([None, "", *["w " * rng.randint(1, 9)] * 8]), lang, source)
        for doc_id, source in enumerate(sources)
        for lang in [rng.choice(["en", "de", None])]
    ]
    docs_df = documents(spark, [*rows, (None, "w " * 100_000, "en", "crawl")])
    doc_hash = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    sort_keys = [
        F.xxhash64(F.lit(7), F.lit(epoch).cast("long"), doc_hash) for epoch in range(3)
    ]
    hashed_docs = docs_df.select(
        "doc_id", "text", "lang", "source", F.array(*sort_keys).alias("draws")
    )
    hashed_docs = hashed_docs.fillna("unknown", ["lang", "source"]).collect()

    remaining_budget = {
        (row.lang, row.source): row.budget
        for row in leaf_budgets(docs_df, config).collect()
    }
    expected = []
    for epoch in range(3):
        for row in sorted(hashed_docs, key=lambda row: row.draws[epoch]):
            if row.text and remaining_budget.get((row.lang, row.source), 0) > 0:
                remaining_budget[row.lang, row.source] -= len(row.text.split())
                expected.append((row.doc_id, epoch))
    mixed_df = mix_sources(docs_df.repartition(3), config)
    assert mixed_df.columns == [*docs_df.columns, "domain", "n_tokens", "epoch"]
    assert "Python" not in physical_plan(mixed_df) and {
        epoch for _, epoch in expected
    } == {0, 1, 2}
    assert_same_rows(
        mixed_df.filter("n_tokens > 0").select("doc_id", "epoch"), expected
    )


def test_samples_duplicate_rows_together_and_overwrites_conflicting_columns(spark):
    docs_df = documents(spark, [(1, "a b", "en", "crawl")] * 2).withColumn(
        "epoch", F.lit("old")
    )
    mixed_df = mix_sources(docs_df, replace(RECIPE, tokens=1), tokens=F.length("text"))
    assert (
        collect_rows(mixed_df.select("doc_id", "domain", "n_tokens", "epoch"))
        == [(1, "web", 3, 0)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows), RECIPE).collect() == []


@pytest.mark.parametrize(
    "fault", [{"source_weights": {"a": -1}}, {"domains": {"a": "s", "b": "s"}}]
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        MixConfig(**fault)
