"""Corpus preprocessing pipeline: language identification, deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns. Inputs may contain nulls and duplicate rows, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.llm import bpe
from recohort.llm.exact_copies import drop_exact_duplicates
from recohort.llm.language import filter_identified_documents, train_language_model
from recohort.llm.mixing import mix_sources
from recohort.llm.near_copies import drop_near_duplicates
from recohort.llm.queries import TRAINING_MIX, load_vocabulary, read_table
from recohort.llm.tasks import stage_and_clean_shuffle
from recohort.sources.scratch import release


def identify_language(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Relabel documents with a language classifier trained on their existing labels.

    Drops documents that are ambiguous or contain no letters, or all of them if none is labeled.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, similarity=0.75, shingle_words=5)


def mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample documents to match the target weights. A document is repeated for each extra epoch."""
    packed_docs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return mix_sources(packed_docs, TRAINING_MIX).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return the ``doc_id``, token ``ids`` and token count for each row."""
    encoded = bpe.encode(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the input documents, staging results as Parquet in the shared directory."""
    docs = read_table(spark, input_dir, "documents")
    staged_dfs = []
    for name, stage_fn in STAGES:
        docs = stage_and_clean_shuffle(stage_fn(spark, docs, input_dir), name)
        release(*staged_dfs)
        staged_dfs = [docs]
    return docs
