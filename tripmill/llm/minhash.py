"""Shingling, MinHash signatures and signature collision counting."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from math import comb
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tripmill.llm.arrays import (
    chunk_slices,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from tripmill.llm.words import Words

_COORDINATE_BITS = 7
COORDINATES = 1 << _COORDINATE_BITS
_PERMUTATIONS = mix64(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | 1
_SHINGLES_IN_CACHE = 1 << 15
_COORDINATES_PER_STEP = 32

Counts = TypeVar("Counts", np.ndarray, Column)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words becomes a single shingle, and a text with no words produces an empty set.
    """
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = words.run_hashes(
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(np.minimum(words.counts, width), counts),
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature row per set. Sets must be non-empty.

    Each entry is a *token*: a minimum hash value with its coordinate packed into the low bits.
    """
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    min_hashes = np.empty((len(sets), COORDINATES), np.uint64)
    for chunk in chunk_slices(sizes, _SHINGLES_IN_CACHE):
        shingles, starts = (
            np.concatenate(sets[chunk]),
            counts_to_offsets(sizes[chunk])[:-1],
        )
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(_PERMUTATIONS):
            min_hashes[chunk, coordinate] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
    return (min_hashes << _COORDINATE_BITS).view(np.int64) | np.arange(COORDINATES)


def match_threshold(similarity: float, false_negative_rate: float) -> int:
    """Return the highest collision threshold that stays within ``false_negative_rate`` at this ``similarity``."""
    pmf = (
        comb(COORDINATES, n) * similarity**n * (1 - similarity) ** (COORDINATES - n)
        for n in range(COORDINATES)
    )
    return max(1, bisect_right(list(accumulate(pmf)), false_negative_rate))


def is_similar(overlap: Counts, total_size: Counts, percent: int) -> Counts:
    """Check whether Jaccard similarity is at least ``percent``, given the intersection size and summed set sizes."""
    return (100 + percent) * overlap >= percent * total_size


def colliding_pairs(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs where ``left[a]`` and ``right[b]`` collide on at least ``threshold`` coordinates.

    A pair is pruned early once it has too many mismatches to reach the threshold.
    """
    mismatches = np.zeros(len(a), np.int64)
    for start in range(0, COORDINATES, _COORDINATES_PER_STEP):
        chunk = slice(start, start + _COORDINATES_PER_STEP)
        mismatches += np.count_nonzero(left[a, chunk] != right[b, chunk], axis=1)
        is_candidate = mismatches <= COORDINATES - threshold
        a = a[is_candidate]
        b = b[is_candidate]
        mismatches = mismatches[is_candidate]
    return a, b
