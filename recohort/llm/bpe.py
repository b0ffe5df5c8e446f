"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Text is pre-tokenized into pieces by a regex. Within a piece, the adjacent token pair with the
lowest rank is merged, leftmost first on ties, until no mergeable pair remains. A segment tree over
the byte positions holds that leftmost minimum at its root. Each merge updates three leaves, so
a piece of n bytes takes O(n log n) time in the worst case.

Encoding and decoding need no shuffle and return one row per input row. Document IDs pass through
even if null or duplicated, and other columns are ignored. A task's memory use is proportional to
its longest text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recohort.llm.tasks import apply_batch_udf, iter_slices
from recohort.llm.texts import text_bytes

# Matches contractions, runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Marks a position with no token, or a pair with no rank.
_SENTINEL = 2**31 - 1
_LOW_32_MASK = 2**32 - 1

# Texts are encoded in slices of this size, within which each distinct piece is merged once.
_SLICE_BYTES = 4_000_000
# Limit the segment tree leaves per batch so that they fit in the CPU cache.
_MAX_BATCH_LEAVES = 2**15
# Below this many trees, a vectorized operation is slower than a scalar step per tree.
_VECTORIZE_THRESHOLD = 8


class Vocabulary:
    """Tokens indexed by rank (also their token ID), and a split pattern without capturing groups."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pattern = regex.compile(pattern)
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._ranks = np.array(
            [*sorted(merges), (2**63 - 1, _SENTINEL)]
        ).T.copy()

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)

    def pair_rank(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(left << 32 | right, _SENTINEL)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def _merge_pairs(
    root_value, state: tuple, height: int, rank_fn: Callable, min_fn: Callable
) -> None:
    """Merge the pair encoded in ``root_value``, or one pair per tree if it is an array."""
    tree, ids, prev_pos, next_pos = state
    rank = root_value >> 32
    left = root_value & _LOW_32_MASK
    before, right = prev_pos[left], next_pos[left]
    after = next_pos[right]
    ids[left], ids[right], next_pos[left], prev_pos[after] = (
        rank,
        _SENTINEL,
        after,
        left,
    )

    updates = (
        (before, rank_fn(ids[before], rank)),
        (left, rank_fn(rank, ids[after])),
        (right, _SENTINEL),
    )
    for position, pair_rank in updates:
        node = len(ids) + position
        value = pair_rank << 32 | position
        tree[node] = value
        for _ in range(height):
            node, value = node >> 1, min_fn(value, tree[node ^ 1])
            tree[node] = value


def _merge_pieces(vocabulary: Vocabulary, ids: np.ndarray, height: int) -> None:
    """Apply BPE merges in place. Each piece spans 2 ** height positions, padded at both ends.

    A leaf packs the rank of the pair starting at its position into the high 32 bits, and the
    position into the low 32 bits. The pieces' trees are subtrees of one heap-ordered array.
    """
    size, positions = len(ids), np.arange(len(ids))
    tree = np.empty(2 * size, np.int64)
    tree[size:] = vocabulary.pair_ranks(ids, np.roll(ids, -1)) << 32 | positions
    for level in range(1, height + 1):
        start = size >> level
        children = tree[2 * start : 4 * start]
        tree[start : 2 * start] = np.minimum(children[::2], children[1::2])

    state = tree, ids, positions - 1, positions + 1
    roots = np.arange(size >> height, 2 * size >> height)
    while len(roots := roots[tree[roots] >> 32 < _SENTINEL]) >= _VECTORIZE_THRESHOLD:
        _merge_pairs(tree[roots], state, height, vocabulary.pair_ranks, np.minimum)
    views = tuple(map(memoryview, state))
    for root in roots.tolist():
        while (root_value := views[0][root]) >> 32 < _SENTINEL:
            _merge_pairs(root_value, views, height, vocabulary.pair_rank, min)


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)), pa.array(values, pa.int32())
    )


def _encode_same_height_pieces(
    vocabulary: Vocabulary, pieces: pa.Array, height: int
) -> pa.ListArray:
    lengths = pc.binary_length(pieces).to_numpy()
    columns = np.arange(2**height)
    ids = np.full((len(pieces), len(columns)), _SENTINEL)
    piece_bytes = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
    ids[(columns > 0) & (columns <= lengths[:, None])] = vocabulary.byte_ids[
        piece_bytes
    ]
    _merge_pieces(vocabulary, ids.ravel(), height)
    return _to_list_array((ids != _SENTINEL).sum(axis=1), ids[ids != _SENTINEL])


def _encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.ListArray:
    """Return the token IDs of each piece. Pieces already in the vocabulary skip merging."""
    token_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(_SENTINEL).to_numpy()
    is_token = token_ids != _SENTINEL
    indices = [np.flatnonzero(is_token)]
    encoded = [_to_list_array(is_token[is_token], token_ids[is_token])]
    heights = np.frexp(pc.binary_length(pieces).to_numpy() + 1)[1]
    for height in np.unique(heights).tolist():
        bucket = np.flatnonzero(~is_token & (heights == height))
        batch_size = max(_MAX_BATCH_LEAVES >> height, 1)
        for start in range(0, len(bucket), batch_size):
            indices.append(bucket[start : start + batch_size])
            encoded.append(
                _encode_same_height_pieces(vocabulary, pieces.take(indices[-1]), height)
            )
    return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text, given as bytes, to token IDs. Invalid UTF-8 is replaced with U+FFFD."""
    pieces_per_text = [
        pa.array(vocabulary.pattern.findall(text.decode(errors="replace")), pa.binary())
        for text in texts.to_pylist()
    ]
    pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
    ids_per_piece = _encode_pieces(vocabulary, pieces.dictionary).take(pieces.indices)
    piece_offsets = np.cumsum([0, *map(len, pieces_per_text)])
    return pa.ListArray.from_arrays(
        ids_per_piece.offsets.take(piece_offsets), ids_per_piece.values
    )


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token IDs to bytes, or to null if it is null or contains an unknown ID."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    tokens = vocabulary.tokens.take(pa.array(flat_ids, mask=is_unknown))
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full text (empty for null or empty text).

    No special tokens are added. With ``round_trip``, a ``decoded`` column holds the decoded bytes.
    """
    output_fields = StructType.fromDDL(
        "ids array<int>" + (", decoded binary" if round_trip else "")
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    schema = StructType([texts.schema[0], *output_fields])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            ids = encode_texts(vocabulary, chunk["text"])
            decoded = [decode_ids(vocabulary, ids)] if round_trip else []
            yield pa.record_batch([chunk["doc_id"], ids, *decoded], names=schema.names)

    return texts.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each ``doc_id`` with its ``ids`` as ``decoded`` bytes, or null if any ID is unknown."""
    ids = F.col("ids").try_cast("array<int>")
    decoded = apply_batch_udf(
        lambda id_lists: decode_ids(vocabulary, id_lists), "binary", ids
    )
    return encoded_df.select("doc_id", decoded.alias("decoded"))
