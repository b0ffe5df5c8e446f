"""Distributed suffix sorting by prefix doubling (Manber and Myers, 1993).

Suffixes are first ranked by their leading bytes. Each subsequent round pairs a suffix's rank with
the rank at an increasing offset, sorts the pairs in Spark, and ranks them again, which doubles the
prefix length compared. A suffix is dropped as soon as its rank is unique.

Positions are part of the sort key, so a very frequent prefix is spread over many range partitions.
Each task ranks its own partition, and ranks split by a partition boundary are merged afterwards.
Between sorts, ranks are packed into arrays and shuffled by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from recohort.llm.tasks import stage_and_clean_shuffle, iter_slices
from recohort.llm.texts import DOC_KEY, change_mask, spans_to_mask, uint64_windows
from recohort.sources.scratch import release

POSITION_COLUMNS = [*DOC_KEY, "start"]

_POSITION_SCHEMA = "doc long, version long, start int"
_SUFFIX_DTYPE = np.dtype(
    {"names": [*POSITION_COLUMNS, "rank", "later"], "formats": "i8 i8 i4 i8 ?".split()}
)
_RANKED_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "suffixes": pa.binary(),
        "edge": pa.list_(pa.int64()),
        "rank": pa.int64(),
        "has_ties": pa.bool_(),
    }
)
_SUFFIXES_PER_BUCKET = 400_000
_RANKS_PER_TASK = 2**40
_SLICE_BYTES = 2_000_000
_BLOCK_SIZE = 100_000


def expand_spans(texts: DataFrame, func: Callable, value_schema: str) -> DataFrame:
    """Expand text spans into rows with ``POSITION_COLUMNS`` and the columns in ``value_schema``.

    ``func`` receives a batch of concatenated texts and the starts and stops of all their spans. It
    yields tuples of an array of positions and one array per column.
    """
    schema = StructType.fromDDL(f"{_POSITION_SCHEMA}, {value_schema}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            doc_texts = rows["text"].to_pylist()
            offsets = np.cumsum([0, *map(len, doc_texts[:-1])])
            spans = [
                rows[name].flatten().to_numpy()
                + np.repeat(offsets, rows[name].value_lengths())
                for name in ("starts", "stops")
            ]
            for positions, *columns in func(b"".join(doc_texts), *spans):
                doc_indices = np.searchsorted(offsets, positions, side="right") - 1
                position_arrays = [
                    *rows.select(DOC_KEY).take(doc_indices).columns,
                    positions - offsets[doc_indices],
                ]
                yield pa.record_batch([*position_arrays, *columns], schema=arrow_schema)

    return texts.mapInArrow(process_batches, schema)


def _seed_prefixes(
    width: int,
    offsets: Sequence[int],
    text: bytes,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[tuple]:
    """Yield the leading bytes of the requested suffixes and of those they will be paired with."""
    is_required = spans_to_mask(starts, stops, len(text))
    for offset in offsets:
        is_required[offset:] |= is_required[:-offset]
    positions = np.flatnonzero(is_required)
    windows = uint64_windows(text)
    for block_start in range(0, len(positions), _BLOCK_SIZE):
        block = positions[block_start : block_start + _BLOCK_SIZE]
        keys = [
            windows[block + byte_offset] >> 8 * max(byte_offset + 8 - width, 0)
            for byte_offset in range(0, width, 8)
        ]
        # Flip the sign bit so that signed integer order matches byte order.
        yield block, *[(key ^ np.uint64(2**63)).view(np.int64) for key in keys]


def _pack_suffixes(suffixes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Serialize suffixes into one row per document bucket."""
    bucket_ids = (suffixes["doc"] ^ suffixes["version"]) % buckets
    order = np.argsort(bucket_ids)
    bucket_starts = np.flatnonzero(change_mask(bucket_ids[order]))
    groups = zip(
        bucket_ids[order[bucket_starts]],
        np.split(suffixes.take(order), bucket_starts[1:]),
    )
    rows = [
        {"bucket": bucket_id, "suffixes": group.tobytes()}
        for bucket_id, group in groups
    ]
    return pa.RecordBatch.from_pylist(rows, _RANKED_SCHEMA)


def _rank_range(
    keys: Sequence[str], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank one sorted partition, and append two rows with its first and last keys as ``edge``."""
    rank = TaskContext.get().partitionId() * _RANKS_PER_TASK
    previous_row, has_ties = None, False
    for batch in batches:
        # Prepend the previous row to detect a group that continues across batches.
        rows = (
            batch if previous_row is None else pa.concat_batches([previous_row, batch])
        )
        is_group_start = change_mask(*rows.select(keys).columns)[-len(batch) :]
        is_duplicate = (
            change_mask(*rows.select(POSITION_COLUMNS).columns)[-len(batch) :]
            & ~is_group_start
        )
        ranks = rank + np.cumsum(is_group_start)
        suffixes = np.rec.fromarrays(
            [*batch.select(POSITION_COLUMNS).columns, ranks, is_duplicate],
            _SUFFIX_DTYPE,
        )
        # Keep the first and last rows even if they look unique, as they may tie across a boundary.
        is_unique = is_group_start & np.append(is_group_start[1:], False)
        is_unique[0] = False
        yield _pack_suffixes(np.asarray(suffixes).compress(~is_unique), buckets)
        if previous_row is None:
            lower_bound = {
                "rank": ranks[0],
                "edge": [batch[key][0].as_py() for key in keys],
            }
        previous_row, rank, has_ties = (
            batch[-1:],
            ranks[-1],
            has_ties or bool(is_duplicate.any()),
        )
    if previous_row is not None:
        upper_bound = {
            "rank": rank,
            "edge": [previous_row[key][0].as_py() for key in keys],
        }
        yield pa.RecordBatch.from_pylist(
            [lower_bound, {**upper_bound, "has_ties": has_ties}], _RANKED_SCHEMA
        )


def _unpack_suffixes(rank_mapping: np.ndarray, rows: pa.Table) -> dict[str, np.ndarray]:
    """Deserialize suffixes. A key that spans several partitions gets its rank from the first."""
    records = np.frombuffer(b"".join(rows["suffixes"].to_pylist()), _SUFFIX_DTYPE)
    suffixes = {name: records[name].copy() for name in _SUFFIX_DTYPE.names}
    indices = np.searchsorted(rank_mapping[0], suffixes["rank"])
    is_remapped = rank_mapping[0, indices] == suffixes["rank"]
    suffixes["rank"][is_remapped] = rank_mapping[1, indices[is_remapped]]
    suffixes["later"] |= is_remapped
    return suffixes


def _pair_ranks(offset: int, suffixes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Pair each rank with the rank ``offset`` bytes ahead, dropping suffixes that have none."""
    doc_codes, version_codes = (pd.factorize(suffixes[name])[0] for name in DOC_KEY)
    positions = (
        pd.factorize(doc_codes << 32 | version_codes)[0] << 32 | suffixes["start"]
    )
    order = np.argsort(positions)
    positions = positions[order]
    ahead_indices = np.searchsorted(positions, positions + offset, side="right") - 1
    has_match = positions[ahead_indices] == positions + offset
    pairs = {
        name: suffixes[name][order[has_match]] for name in (*POSITION_COLUMNS, "rank")
    }
    return pairs | {"ahead": suffixes["rank"][order[ahead_indices[has_match]]]}


class _RankingRound:
    """One prefix-doubling round, which ranks suffixes by non-position columns and stages them."""

    def __init__(self, suffixes: DataFrame, buckets: int) -> None:
        keys = suffixes.drop(*POSITION_COLUMNS).columns
        rank_range = partial(_rank_range, keys, buckets)
        schema = from_arrow_schema(_RANKED_SCHEMA)
        ranked = suffixes.orderBy(*keys, *POSITION_COLUMNS).mapInArrow(
            rank_range, schema
        )
        self.stored = stage_and_clean_shuffle(ranked, "suffix_ranks")

        # Safe to collect: there are only two boundary rows per shuffle partition.
        boundaries = (
            self.stored.where(F.isnotnull("edge"))
            .select("rank", "edge", "has_ties")
            .collect()
        )
        min_ranks, rank_mapping = {}, {}
        for rank, boundary_key in sorted(
            (row.rank, tuple(row.edge)) for row in boundaries
        ):
            if min_ranks.setdefault(boundary_key, rank) < rank:
                rank_mapping[rank] = min_ranks[boundary_key]
        self._carried_on = np.array([*rank_mapping.items(), (2**63 - 1, 0)]).T.copy()
        self.has_ties = bool(rank_mapping) or any(row.has_ties for row in boundaries)

    def by_documents(
        self, func: Callable[[dict], dict], value_schema: str
    ) -> DataFrame:
        """Apply ``func`` to the ranked suffixes of each document bucket."""
        unpack = partial(_unpack_suffixes, self._carried_on)
        buckets = self.stored.where(F.isnotnull("bucket")).select("bucket", "suffixes")
        return buckets.groupBy("bucket").applyInArrow(
            lambda rows: pa.table(func(unpack(rows))),
            f"{_POSITION_SCHEMA}, rank long, {value_schema}",
        )


def rank_suffixes(texts: DataFrame, length: int, seed_bytes: int = 32) -> DataFrame:
    """Rank suffixes by their first ``length`` bytes, stopping early if no ties remain.

    ``texts`` has the ``DOC_KEY``, the ``text`` as bytes, and the ``starts`` and ``stops`` of the
    spans of positions to rank, which must be at least ``length`` bytes before the end of the text.
    The first round compares up to ``seed_bytes`` bytes directly.

    The result contains every requested suffix that ties with another, and may contain others. Each
    row has the ``POSITION_COLUMNS``, a ``rank`` in lexicographic byte order, and a ``later`` flag
    that is true if the suffix ties with an earlier one.
    """
    lengths = [length]
    while lengths[0] > seed_bytes:
        lengths.insert(0, (lengths[0] + 1) // 2)
    offsets = [longer - shorter for shorter, longer in pairwise(lengths)]

    spans = texts.select(F.inline(F.arrays_zip("starts", "stops")))
    n_suffixes = spans.agg(F.sum(F.col("stops") - F.col("starts"))).first()[0] or 0
    buckets = n_suffixes * 2 ** len(offsets) // _SUFFIXES_PER_BUCKET + 1

    seed_schema = ", ".join(
        f"from_{byte_offset} long" for byte_offset in range(0, lengths[0], 8)
    )
    current_round = _RankingRound(
        expand_spans(texts, partial(_seed_prefixes, lengths[0], offsets), seed_schema),
        buckets,
    )
    for offset in offsets:
        if not current_round.has_ties:
            break
        pairs = current_round.by_documents(partial(_pair_ranks, offset), "ahead long")
        previous_round = current_round
        current_round = _RankingRound(pairs, buckets)
        release(previous_round.stored)
    return current_round.by_documents(dict, "later boolean")
