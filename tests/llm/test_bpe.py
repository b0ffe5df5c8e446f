"""Test byte-pair encoding against tiktoken and with encode/decode round trips."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from recohort.llm import bpe
from recohort.llm.queries import token_digests
from tests.llm.corpora import documents, generate_text, make_duplicate_corpus
from tests.support import assert_same_rows, make_dataframe, physical_plan

BYTE_TOKENS = {bytes([byte]): byte for byte in range(256)}
TINY_VOCABULARY = bpe.Vocabulary(
    BYTE_TOKENS | {b"bc": 256, b"aa": 257, b"ab": 258, b"aaa": 259, b"xyz": 261}
)


def encode_to_lists(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    return bpe.encode_texts(vocabulary, pa.array(texts, pa.binary())).to_pylist()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert encode_to_lists(TINY_VOCABULARY, ["abc", "aaaaa", "xyz", "xyzz", ""]) == [
        [97, 256],
        [257, 259],
        [261],
        [120, 121, 122, 122],
        [],
    ]


def test_matches_tiktoken_on_edge_cases_and_long_texts(ranks, library):
    rng = Random(1)
    symbols = [*" \t\n\r\x0b\x1c\x85\xa0 　\x00'sd1²é́中🙂!", "'ll", "<|endoftext|>"]
    texts = [text or "" for _, text in make_duplicate_corpus(seed=1)]
    texts += ["".join(rng.choices(symbols, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [f"a{chr(codepoint)} {chr(codepoint)}1" for codepoint in range(0x800)]
    texts += ["a" * 20_000, " " * 5000 + "x", generate_text(rng, 3000).replace(" ", "")]
    texts += [
        generate_text(rng, 40).replace(" ", "")[:length] for length in range(1, 140)
    ]
    assert encode_to_lists(bpe.Vocabulary(ranks), texts) == list(
        map(library.encode_ordinary, texts)
    )


def test_round_trip_handles_edge_cases_without_shuffle(spark):
    long_text = generate_text(Random(2), 1000, "de") * 600
    rows = [
        *make_duplicate_corpus(seed=2),
        (None, "no id"),
        (1, long_text),
        (2, "twice"),
        (2, "twice"),
    ]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), TINY_VOCABULARY), TINY_VOCABULARY
    )
    assert "Exchange" not in physical_plan(decoded_df)
    assert_same_rows(
        decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[97, 256], [], None, [260], [97, -1], [None], [2**40]]
    decoded_df = bpe.decode(
        make_dataframe(
            spark, list(enumerate(id_lists)), "doc_id long, ids array<long>"
        ),
        TINY_VOCABULARY,
    )
    assert_same_rows(
        decoded_df, list(enumerate([b"abc", b"", None, None, None, None, None]))
    )


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_encode_handles_empty_input_and_null_text(spark):
    assert bpe.encode(documents(spark, []), TINY_VOCABULARY).collect() == []
    assert_same_rows(
        bpe.encode(documents(spark, [(1, None)]), TINY_VOCABULARY, round_trip=True),
        [(1, [], b"")],
    )


def test_token_digests_match_tiktoken(spark, corpus, library):
    expected = []
    for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(token_digests(spark, corpus), expected)
