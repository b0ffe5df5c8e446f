"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed byte
n-grams. A text is assigned the language whose codeword minimizes the loss against the predictions.
Each bit's loss is weighted by its observed reliability for that language (Escalera et al., 2010).
Codewords have a large Hamming distance, so a few bit errors do not change the predicted language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recohort.llm.tasks import apply_row_udf
from recohort.llm.texts import HASH_MULTIPLIERS, uint64_windows, text_bytes
from recohort.operators.groups import first_per_group
from recohort.operators.joins import splittable_join
from recohort.sources.scratch import stage

UNDETERMINED = "und"

_FEATURE_BITS = 18
_NGRAM_SHIFTS = np.array([[64 - 8 * length] for length in (1, 2, 3, 4)], np.uint64)
_BLOCK_SIZE = 2**14

# Examples range from a word or two to a paragraph, so the classifiers also handle short texts.
_SHORTEST_EXAMPLE, _LONGEST_EXAMPLE = 10, 400
_LEARNING_RATE = 0.5

_LETTER_PATTERN = regex.compile(r"\p{L}")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def codewords(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language. Any two differ in at least half of their bits.

    The codewords are rows of a Hadamard matrix. For up to six languages, the columns cover every
    binary split of the languages.
    """
    order = max(min(n_languages - 1, 5), (n_languages - 1).bit_length())
    rows = np.array(sorted(range(2**order), key=int.bit_count)[:n_languages], int)
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, 2**order)) % 2, -1.0, 1.0
    )


def _normalize_text(text: bytes) -> bytes:
    """Return lowercase words joined and padded by single spaces; empty if there are no letters."""
    decoded = text.decode(errors="ignore")
    if not _LETTER_PATTERN.search(decoded):
        return b""
    return b" ".join(
        [b"", *decoded.lower().encode().translate(_NON_LETTER_TO_SPACE).split(), b""]
    )


def _hash_ngrams(windows: np.ndarray) -> np.ndarray:
    ngrams = windows.astype(np.uint64) >> _NGRAM_SHIFTS
    return (
        (ngrams * HASH_MULTIPLIERS[0] >> np.uint64(64 - _FEATURE_BITS))
        .ravel()
        .view(np.int64)
    )


def _feature_value(length: int) -> float:
    """Return one n-gram's feature value. The total grows with length up to ``_LONGEST_EXAMPLE``."""
    return min(length, _LONGEST_EXAMPLE) ** 0.5 / (2 * length)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier with n-gram ``weights`` per bit and each bit's ``reliability`` per language."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, normalized_text: bytes) -> np.ndarray:
        windows = uint64_windows(normalized_text)
        total = np.zeros(self.code.shape[1])
        for start in range(0, len(windows), _BLOCK_SIZE):
            weights = self.weights.take(
                _hash_ngrams(windows[start : start + _BLOCK_SIZE]), axis=0
            )
            total += np.ones(len(weights), np.float32) @ weights
        return total * _feature_value(len(normalized_text))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language scores that sum to 1. The nearest codeword scores highest."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Two codewords differ in about half their bits, so the log odds are twice the loss gap.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def judge(self, text: bytes) -> tuple[str, float, float]:
        """Return the predicted language, its score, and its lead over the second-best score."""
        normalized_text = _normalize_text(text)
        if not normalized_text or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        scores = self.decode(self.margins(normalized_text))
        second_best, best = sorted([0.0, *scores])[-2:]
        return self.languages[scores.argmax()], best, best - second_best


def _sample_passages(text: bytes, count: int) -> list[bytes]:
    normalized_text = _normalize_text(text)
    rng = np.random.default_rng(xxh3_64_intdigest(text))
    lengths = _SHORTEST_EXAMPLE * (_LONGEST_EXAMPLE / _SHORTEST_EXAMPLE) ** rng.random(
        count
    )
    lengths = np.minimum(lengths.astype(int), len(normalized_text))
    starts = rng.integers(len(normalized_text) - lengths + 1)
    return [
        normalized_text[start : start + length]
        for start, length in zip(starts, lengths)
        if length
    ]


def _build_training_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample random passages from distinct texts, balanced by language, in deterministic order."""
    texts = labelled_docs.filter(F.isnotnull("lang") & F.isnotnull("text"))
    texts = texts.select(
        "lang", text_bytes().alias("text"), F.xxhash64("text").alias("hash")
    )
    text_counts = texts.groupBy("lang").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    examples_per_text = (
        max_examples / F.count("*").over(Window.partitionBy()) / F.col("texts")
    )
    rates = stage(
        text_counts.select("lang", examples_per_text.alias("per_text")), "example_rates"
    )

    count = F.floor(F.col("per_text") + F.pmod("hash", F.lit(2**52)) / 2**52)
    sampled = (
        splittable_join(texts, rates, ["lang"])
        .withColumn("count", count)
        .filter("count > 0")
    )
    sampled = first_per_group(sampled, ["lang", "hash"], ["count"])
    passages = sampled.select(
        "lang",
        "hash",
        apply_row_udf(_sample_passages, "array<binary>", "text", "count"),
    )
    examples = passages.toDF("lang", "hash", "cut").select(
        "*", F.posexplode("cut").alias("at", "text")
    )
    ordered = examples.orderBy(F.xxhash64("lang", "hash", "at")).limit(max_examples)
    return ordered.select("lang", "text")


def train_language_model(
    labelled_docs: DataFrame, max_examples: int = 24_000
) -> LanguageModel:
    """Fit a model to rows with a ``text`` and its ``lang`` label.

    Training uses at most ``max_examples`` passages of up to 400 bytes, sampled from all rows. Rows
    with no label or no letters are skipped, and duplicate texts count once. If no rows remain, the
    model has no languages and classifies every text as undetermined.
    """
    examples = _build_training_examples(labelled_docs, max_examples).collect()
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    codebook = codewords(len(languages))
    weights = np.zeros((2**_FEATURE_BITS, codebook.shape[1]), np.float32)
    squared_grads = np.full(len(weights), 1e-3, np.float32)
    correct_counts = np.ones_like(codebook)

    # One pass of AdaGrad. Each bit is evaluated on an example before its weights are updated.
    for label, row in zip(labels, examples) if codebook.size else ():
        features, counts = np.unique(
            _hash_ngrams(uint64_windows(bytes(row.text))), return_counts=True
        )
        values = counts * _feature_value(len(row.text))
        signed_margins = codebook[label] * (values @ weights[features])
        correct_counts[label] += signed_margins > 0
        errors = codebook[label] * np.exp(-np.logaddexp(0, signed_margins))
        squared_grads[features] += values**2 * (errors @ errors / len(errors))
        weights[features] += np.outer(
            _LEARNING_RATE * values / np.sqrt(squared_grads[features]), errors
        )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), codebook, weights, reliability)


def _prediction_column(model: LanguageModel) -> Column:
    schema = "lang_pred string, score double, lead double"
    return apply_row_udf(model.judge, schema, text_bytes()).alias("verdict")


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` per input row.

    Predictions use the full text and no other column. A prediction is ambiguous if the best score
    leads by less than ``min_lead``; ties are broken by language name. Null text or text without
    letters is "und" and ambiguous, with score 0. Null and duplicate ids pass through.
    """
    is_ambiguous = (F.col("verdict.lead") < min_lead).alias("ambiguous")
    predictions = docs.select("doc_id", _prediction_column(model))
    return predictions.select(
        "doc_id", "verdict.lang_pred", "verdict.score", is_ambiguous
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Keep rows whose predicted language is neither "und" nor ambiguous, and store it in ``lang``.

    All other columns are preserved regardless of their names.
    """
    predictions = docs.select(F.struct("*").alias("row"), _prediction_column(model))
    identified = predictions.filter(
        (F.col("verdict.score") > 0) & (F.col("verdict.lead") >= min_lead)
    )
    relabelled = F.col("row").withField("lang", F.col("verdict.lang_pred"))
    return identified.select(relabelled.alias("row")).select("row.*")
