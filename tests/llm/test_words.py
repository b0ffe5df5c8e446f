"""Test vectorized word tokenization against splitting each text individually."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recohort.llm.words import Words

PIECES = st.sampled_from(
    [b"a", b"b", b"\0", b"\xc2\xa0", b"abcdefgh", b" ", b"\n", b"\x0b", b"\x1c"]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(PIECES, max_size=30).map(b"".join), max_size=6))
def test_tokens_match_split_and_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(texts, pa.binary()))
    tokenized = [text.split() for text in texts]
    expected = [
        (i, pos, len(doc) - pos)
        for i, doc in enumerate(tokenized)
        for pos in range(len(doc))
    ]
    assert list(zip(words.owner, words.position, words.left)) == expected

    tokens = sum(tokenized, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
    for i, text in enumerate(texts):
        assert words.joined(i, np.ones(len(tokenized[i]), bool)) == text.lstrip()


def test_hash_depends_on_every_byte_at_every_word_length():
    variants = {
        b"a" * prefix_len + bytes([byte]) + b"a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for byte in (0, *range(33, 256))
    }
    assert len(set(Words(pa.array([b" ".join(variants)])).hashes().tolist())) == len(
        variants
    )


def test_listed_positions_are_relative_to_each_text():
    words = Words(pa.array([b"a b", b"", b"c d e"]))
    positions = pa.array([[9], [1], None, [0, 2]], pa.list_(pa.int32()))[1:]
    assert np.flatnonzero(words.listed(positions)).tolist() == [1, 2, 4]
