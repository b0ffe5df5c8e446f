"""Queries that run the corpus operators with production settings on an input folder's tables.

For operators that rewrite text, the queries report counts and SHA-256 digests of the output, so
that two runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.llm import bpe
from recohort.llm.exact_copies import find_exact_duplicates
from recohort.llm.language import identify_languages, train_language_model
from recohort.llm.mixing import MixConfig, mix_sources
from recohort.llm.near_copies import find_near_duplicates
from recohort.llm.repeated_bytes import remove_repeated_bytes
from recohort.llm.repeated_words import remove_repeated_words
from recohort.llm.texts import text_bytes
from recohort.llm.webpages.extraction import extract_main_text, train_extractor
from recohort.llm.webpages.layouts import generate_synthetic_pages

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"

# Targets 80% of the corpus size, upsampling curated domains and smaller languages up to two epochs.
TRAINING_MIX = MixConfig(
    domains={
        "web": [f"src{index}" for index in range(10)],
        "news": [f"src{index}" for index in range(10, 15)],
        "books": [f"src{index}" for index in range(15, 18)],
        "science": ["src18", "src19"],
    },
    domain_weights={"web": 8, "news": 4, "books": 4, "science": 4},
    language_weights={"en": 3, "de": 1, "es": 1, "fr": 1},
    source_weights={"src0": 2},
    corpus_share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page and report its length."""
    weights = train_extractor(generate_synthetic_pages(spark))
    texts = extract_main_text(read_table(spark, input_dir, "pages"), weights)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "confidence")


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return bpe.encode(docs, load_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_word_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's count of words in repeated passages and a digest of the rest."""
    deduplicated = remove_repeated_words(
        read_table(spark, input_dir, "documents"), window_words=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def training_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the production training mix, with one row per document and epoch it appears in."""
    return mix_sources(read_table(spark, input_dir, "documents"), TRAINING_MIX)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_copy_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's canonical copy among its exact duplicates and a digest of its text."""
    digest = {"text_sha256": F.sha2(text_bytes(), 256)}
    return find_exact_duplicates(
        read_table(spark, input_dir, "documents"), carry=digest
    )


def near_copy_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, similarity=0.75, shingle_words=5)


def repeated_byte_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's count of bytes removed as duplicates and a digest of the rest."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, input_dir, "documents"), min_bytes=100
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)
