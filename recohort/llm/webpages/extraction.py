"""Train the tree model on labelled pages and use it to extract main text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.llm.tasks import apply_batch_udf, iter_slices
from recohort.llm.texts import text_bytes
from recohort.llm.webpages.dom import Forest
from recohort.llm.webpages.features import extract_features
from recohort.llm.webpages.tree_model import (
    AROUND,
    BOILERPLATE,
    CONTENT,
    Trees,
    content_marginals,
    fit,
)

_PAGES_PER_STEP = 25
_SLICE_BYTES = 500_000


def _build_trees(forest: Forest) -> Trees:
    return Trees(
        extract_features(forest), forest.is_text, forest.parent, forest.levels()
    )


def _build_labelled_trees(
    pages: Sequence[str], texts: Sequence[str]
) -> tuple[Trees, np.ndarray]:
    forest = Forest(pages)
    lines = [set(text.split("\n")) for text in texts]
    is_content = [
        node.text in lines[page] for node, page in zip(forest.nodes, forest.page)
    ]
    content_counts = forest.below(forest.is_text & is_content)
    is_wrapper = (
        forest.largest_child(content_counts * ~forest.is_text)
        == content_counts[forest.root]
    )
    return _build_trees(forest), np.select(
        [content_counts == 0, is_wrapper], [BOILERPLATE, AROUND], CONTENT
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 1500) -> np.ndarray:
    """Fit model weights to pages' ``html`` and their main ``text`` (one block per line).

    Trains on at most ``max_pages`` pages, sampled by hash. Rows with a null in either column are
    dropped. Raises ``ValueError`` if no rows remain.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    rows = valid_df.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    if not rows:
        raise ValueError("There is no labelled page to learn from")
    batch_starts = range(0, len(rows), _PAGES_PER_STEP)
    return fit(
        [
            _build_labelled_trees(*zip(*rows[start : start + _PAGES_PER_STEP]))
            for start in batch_starts
        ]
    )


def predict_main_texts(
    weights: np.ndarray, pages: Sequence[str]
) -> list[tuple[str, float]]:
    """Return each page's main text and the mean probability of its predicted block labels."""
    forest = Forest(pages)
    marginals = content_marginals(weights, _build_trees(forest))
    blocks = [[] for _ in pages]
    for index in np.flatnonzero(forest.is_text & (marginals > 0.5)):
        blocks[forest.page[index]].append(forest.nodes[index].text)
    expected_errors = np.bincount(
        forest.page, forest.is_text * np.minimum(marginals, 1 - marginals).clip(0)
    )
    confidence = 1 - expected_errors / np.maximum(
        np.bincount(forest.page, forest.is_text), 1
    )
    return list(zip(map("\n".join, blocks), confidence.round(6).tolist()))


def _extract_batch(weights: np.ndarray, pages: pa.Array) -> list[tuple[str, float]]:
    results = []
    for page_slice in iter_slices(pages, _SLICE_BYTES):
        decoded_pages = [
            html.decode(errors="replace") for html in pages[page_slice].to_pylist()
        ]
        results += predict_main_texts(weights, decoded_pages)
    return results


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Extract each page's main text: the blocks with a content probability above 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines in document order. One ``<br>`` is whitespace, and two in a row end a block.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and the model's ``confidence``.
    No shuffle is required. A null or empty page yields empty text, and markup may be unclosed or
    nested to any depth. IDs and URLs pass through even if they are null or duplicated, and other
    columns are ignored.
    """
    result_schema = "text string, confidence double"
    extracted = apply_batch_udf(
        partial(_extract_batch, weights), result_schema, text_bytes("html")
    )
    return pages.select("page_id", "url", extracted.alias("found")).select(
        "page_id", "url", "found.*"
    )
