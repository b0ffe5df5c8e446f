"""Test each corpus pipeline stage on synthetic documents with injected duplicates and edge cases."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from recohort.llm import bpe
from recohort.llm.queries import load_vocabulary
from recohort.sources.scratch import stage
from tests.llm.corpora import SYLLABLES, documents, replace_random_words, generate_text
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("ranks")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    languages = rng.choices(list(SYLLABLES), k=200)
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang, f"src{n % 20}")
        for n, lang in enumerate(languages)
    ]
    clean_rows += [
        (200, generate_text(rng, 20_000), None, None),
        (None, generate_text(rng, 50), "en", "src1"),
    ]
    non_alpha_rows = [
        (300, None, "en", "src0"),
        (301, "", None, None),
        (302, "1 2 3", "en", "src0"),
    ]
    exact_duplicates = [(-1, *clean_rows[0][1:]), clean_rows[1]]
    near_duplicates = [
        (400, replace_random_words(rng, clean_rows[2][1], 1), *clean_rows[2][2:])
    ]
    docs_df = documents(
        spark, clean_rows + non_alpha_rows + exact_duplicates + near_duplicates
    )

    results = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], str(tmp_path)), name))
    _, labelled_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = results
    assert all(df.columns == docs_df.columns for df in results[:-1])
    for df, rows in (
        (labelled_df, clean_rows + exact_duplicates + near_duplicates),
        (exact_deduped_df, clean_rows + near_duplicates),
        (near_deduped_df, clean_rows),
    ):
        assert_same_rows(
            df.select("doc_id", "lang"), [(row[0], row[2] or "en") for row in rows]
        )

    sampled_rows = [(row.doc_id, row.text.encode()) for row in mixed_df.collect()]
    assert (
        len(set(sampled_rows)) < len(clean_rows)
        and max(Counter(sampled_rows).values()) == 2
    )
    assert_same_rows(bpe.decode(encoded_df, load_vocabulary()), sampled_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "n_tokens"],
        [],
    )
