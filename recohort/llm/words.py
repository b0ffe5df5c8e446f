"""Vectorized whitespace tokenization and word hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from recohort.llm.texts import uint64_windows, hash_strings, mask_to_spans, mix_bits

# Words up to this length are hashed from their first and last eight bytes.
_SHORT_WORD_BYTES = 16


class Words:
    """The words in a batch of texts, indexed across the batch. Texts must be non-null bytes.

    Attributes:
        first, counts: Per text, the index of its first word and its word count.
        owner, position, left: Per word, the index of its text, its position in that text, and the
            number of words remaining in that text, including itself.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.to_pylist()
        self._content = b" ".join([b"", *self.texts, b""])
        content = np.frombuffer(self._content, np.uint8)
        is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2]
        self._text_ends = np.cumsum(
            [len(text) + 1 for text in self.texts], dtype=np.int64
        )

        cumulative_counts = np.searchsorted(self._starts, self._text_ends)
        self.counts = np.diff(cumulative_counts, prepend=0)
        self.first = cumulative_counts - self.counts
        word_indices = np.arange(len(self._starts))
        self.owner = np.repeat(np.arange(len(self.texts)), self.counts)
        self.position = word_indices - np.repeat(self.first, self.counts)
        self.left = np.repeat(cumulative_counts, self.counts) - word_indices

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's full byte content, independent of its context."""
        windows = uint64_windows(self._content)
        lengths = (self._stops - self._starts).view(np.uint64)
        prefixes = windows[self._starts] >> 8 * (8 - np.minimum(lengths, 8))
        hashes = mix_bits(mix_bits(prefixes) + lengths)
        multi_window_idx = np.flatnonzero(lengths > 8)
        hashes[multi_window_idx] = mix_bits(
            hashes[multi_window_idx] + windows[self._stops[multi_window_idx] - 8]
        )
        long_word_idx = multi_window_idx[lengths[multi_window_idx] > _SHORT_WORD_BYTES]
        bounds = zip(
            self._starts[long_word_idx].tolist(), self._stops[long_word_idx].tolist()
        )
        hashes[long_word_idx] = hash_strings(
            [self._content[start:stop] for start, stop in bounds]
        )
        return mix_bits(hashes)

    def listed(self, positions: pa.ListArray) -> np.ndarray:
        """Convert per-text position lists to a word mask. Null lists are treated as empty."""
        sizes = positions.value_lengths().fill_null(0).to_numpy()
        mask = np.zeros(len(self.owner), bool)
        mask[np.repeat(self.first, sizes) + positions.flatten().to_numpy()] = True
        return mask

    def of_text(self, text_index: int) -> slice:
        return slice(
            self.first[text_index], self.first[text_index] + self.counts[text_index]
        )

    def joined(self, text_index: int, keep_mask: np.ndarray) -> bytes:
        """Concatenate the selected words of one text, preserving their trailing whitespace."""
        bounds = np.append(
            self._starts[self.of_text(text_index)], self._text_ends[text_index]
        )
        return b"".join(
            self._content[bounds[start] : bounds[stop]]
            for start, stop in mask_to_spans(keep_mask)
        )
