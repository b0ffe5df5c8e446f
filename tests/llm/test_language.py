"""Test language identification on held-out texts and the model's error-correcting output codes."""

from __future__ import annotations

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from recohort.llm.language import (
    LanguageModel,
    codewords,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from recohort.llm.queries import document_languages, read_table
from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, collect_rows


def make_labelled_documents(seed: int, n_docs: int, n_words: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=(1, 8, 1, 1), k=n_docs)
    return [
        (doc_id, generate_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


TRAINING_ROWS = [
    *make_labelled_documents(1, 200, 60),
    (None, None, "en"),
    (900, "no label", None),
    (901, "123", "xx"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(documents(spark, TRAINING_ROWS), max_examples=2000)


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 32, 100])
def test_hamming_distance_exceeds_half_codeword_length(languages):
    codebook = codewords(languages)
    assert len(codebook) == languages
    assert (
        min(np.sum(left != right) for left, right in combinations(codebook, 2))
        > codebook.shape[1] / 2
    )


def test_decode_corrects_single_bit_errors_and_ties_at_midpoint(model):
    for lang_index, codeword in enumerate(model.code):
        for error_mask in np.eye(len(codeword)):
            assert (
                model.decode(3 * codeword * (1 - 2 * error_mask)).argmax() == lang_index
            )
    midpoint_scores = model.decode(3 * (model.code[0] + model.code[1]))
    assert midpoint_scores[:2] == pytest.approx([0.5, 0.5], abs=0.02)


def test_short_held_out_texts_are_identified(spark, model):
    rows = make_labelled_documents(2, 400, 4)
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), model).collect()
    }
    assert model.languages == tuple(SYLLABLES)
    assert (
        np.mean([predictions[doc_id].lang_pred == lang for doc_id, _, lang in rows])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_training_is_invariant_to_order_partitioning_and_duplicates(spark, model):
    shuffled_df = documents(
        spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 100
    ).repartition(5)
    assert np.array_equal(
        train_language_model(shuffled_df, max_examples=2000).weights, model.weights
    )


def test_classifies_full_text_and_rejects_texts_without_letters(spark, model):
    rng = Random(3)
    long_text = generate_text(rng, 5000, "en") + generate_text(rng, 60_000, "de")
    uppercase_text = generate_text(rng, 20, "fr").upper()
    non_alpha_rows = [(1, None, "en"), (2, "", "en"), (3, "12 ² — 🙂", "en")]
    docs_df = documents(
        spark,
        [
            *non_alpha_rows,
            (4, long_text, "en"),
            (None, uppercase_text, None),
            (None, uppercase_text, None),
        ],
    )
    predictions_df = identify_languages(docs_df, model).filter("doc_id < 4")
    assert_same_rows(
        predictions_df, [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    )
    filtered_df = filter_identified_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "lang"), [(4, "de"), (None, "fr"), (None, "fr")]
    )


def test_tied_scores_are_ambiguous_and_rejected(spark, model):
    uniform_model = LanguageModel(
        model.languages, model.code, 0 * model.weights, np.ones((4, 7)) / 7
    )
    docs_df = documents(spark, [(1, "anything")])
    assert collect_rows(identify_languages(docs_df, uniform_model)) == [
        (1, "de", 0.25, True)
    ]
    assert filter_identified_documents(docs_df, uniform_model).collect() == []


def test_single_language_and_empty_models(spark):
    docs_df = documents(spark, [(1, "some words", "en")])
    empty_df = documents(spark, [])
    english_model = train_language_model(docs_df, 10)
    empty_model = train_language_model(empty_df)
    assert collect_rows(identify_languages(docs_df, english_model)) == [
        (1, "en", 1.0, False)
    ]
    assert collect_rows(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0.0, True)
    ]
    assert identify_languages(empty_df, english_model).collect() == []


def test_accuracy_on_held_out_documents(spark, corpus):
    labels_df = read_table(spark, corpus, "documents").select("doc_id", "lang")
    rows = document_languages(spark, corpus).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.ambiguous for row in rows]) < 0.01
