"""HyperMinHash: MinHash in floating-point registers (Yu and Weber, 2017).

A set's hashes are partitioned into buckets. Each bucket's 16-bit register stores only the
leading-zero count and a few mantissa bits of its minimum hash. An empty bucket's register is 0.
"""

from __future__ import annotations

import numpy as np

from recohort.llm.texts import mix_bits

_MANTISSA_BITS = 10
# The low bits of a hash are interpreted as a fraction, and the remaining bits select its bucket.
_FRACTION_BITS = 48


class HyperMinHash:
    """Build and compare sketches of ``bands`` times ``rows`` registers.

    Sets with Jaccard similarity s collide in an LSH band with probability s ** rows. The defaults
    miss about one pair in a million at s = 0.75, and one in a billion at s = 0.8.
    """

    def __init__(self, bands: int = 52, rows: int = 5) -> None:
        self.bands = bands
        self.rows = rows
        self.buckets = bands * rows
        rng = np.random.default_rng(0)
        self._lenders = rng.random((self.buckets, self.buckets), np.float32)
        self._salts = rng.integers(
            2**64, size=(bands, rows), dtype=np.uint64
        ) | np.uint64(1)

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the sketch of a set of 64-bit hashes."""
        high_bits, fractions = np.divmod(
            hashes.view(np.uint64), np.uint64(2**_FRACTION_BITS)
        )
        min_hashes = np.ones(self.buckets)
        np.minimum.at(
            min_hashes, high_bits % self.buckets, (fractions + 0.5) / 2**_FRACTION_BITS
        )
        significand, exponent = np.frexp(min_hashes)
        mantissa = ((2 * significand - 1) * 2**_MANTISSA_BITS).astype(np.int32)
        return ((1 - exponent) << _MANTISSA_BITS | mantissa).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band, or an empty array for the empty set.

        The sketch is densified: each empty bucket copies the first non-empty one in its own probe
        order, so small sets collide in a band as often as large ones (Shrivastava, 2017).
        """
        filled = np.flatnonzero(registers)
        empty = np.flatnonzero(registers == 0)
        if not len(filled):
            return np.empty(0, np.int64)
        source = np.arange(self.buckets)
        source[empty] = filled[self._lenders[empty].take(filled, axis=1).argmin(axis=1)]
        packed = (
            (source << 16 | registers[source])
            .view(np.uint64)
            .reshape(self.bands, self.rows)
        )
        return mix_bits(packed * self._salts).sum(axis=1).view(np.int64)

    def chance_matches(self, left_size: int, right_size: int) -> float:
        """Return the expected number of register collisions for disjoint sets of these sizes."""
        bounds = 2.0 ** -np.arange(_FRACTION_BITS + 1) / self.buckets
        left_probs, right_probs = (
            np.diff(np.exp(size * np.log1p(-bounds)))
            for size in (left_size, right_size)
        )
        return self.buckets * float(left_probs @ right_probs) / 2**_MANTISSA_BITS

    def similarity(
        self, left: bytes, right: bytes, left_size: int, right_size: int
    ) -> tuple[float, int]:
        """Return the Jaccard estimate of two sketches and the number of buckets filled in either."""
        left = np.frombuffer(left, np.uint16)
        right = np.frombuffer(right, np.uint16)
        n_filled = np.count_nonzero(left | right)
        n_matches = n_filled - np.count_nonzero(left != right)
        return (n_matches - self.chance_matches(left_size, right_size)) / max(
            n_filled, 1
        ), n_filled
