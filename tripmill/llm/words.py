"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import counts_to_offsets, concat_ranges, mix64

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains
    ``counts[t]`` words, starting at word index ``offsets[t]``. Each text is followed by one space.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in encoded])
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._eight_bytes(self.starts, self.ends)
            + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_chunks)
        chunk_idx = concat_ranges(1, n_chunks)
        chunk_hashes = mix64(
            self._eight_bytes(
                self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
            )
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunk_hashes + chunk_idx.view(np.uint64)),
            counts_to_offsets(n_chunks)[:-1],
        )
        return hashes

    def run_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 1
    ) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of ``lengths`` words from each word index in ``starts``."""
        base = int(mix64(np.array([seed], np.uint64))[0]) & ~7 | 5
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, base, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 1 << 64), np.uint64))
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTES[np.minimum(ends - starts, 8)]
