"""Simple-8b encoding: pack as many integers as fit into each 64-bit word (Anh and Moffat, 2010).

A word has a 4-bit selector in its top bits and 60 bits of slots, with the first value in the lowest bits. Selector 0
is the escape for a value too wide for any slot: the word stores its index in a list of uncompressed values.
No word spans two blocks of ``BLOCK_SIZE`` values, so encoding is vectorized across blocks and any block can
be decoded independently from its offset.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import counts_to_offsets

BLOCK_SIZE = 512
ESCAPE = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
BITS = (60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0)
_PAYLOAD_BITS = 60
_NEVER_FITS = 255


class Packed(NamedTuple):
    words: np.ndarray
    block_offsets: (
        np.ndarray
    )  # index of each block's first word, followed by the total word count
    escapes: np.ndarray


def encode(values: np.ndarray) -> Packed:
    """Encode unsigned integers of up to 64 bits, greedily packing as many as possible into each word."""
    values = np.array(values, np.uint64)
    densest_selectors = _find_densest_selectors(values)
    word_starts = _find_word_starts(densest_selectors)
    selectors = densest_selectors[word_starts]
    escape_positions = word_starts[selectors == ESCAPE]
    escapes = values[escape_positions]
    values[escape_positions] = np.arange(len(escape_positions))

    words = selectors.astype("<u8") << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = word_starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[starts + slot] << (slot * BITS[selector])
        words[word_idx] |= payload
    block_offsets = np.append(
        np.searchsorted(word_starts, np.arange(0, len(values), BLOCK_SIZE)), len(words)
    )
    return Packed(words, block_offsets.astype(np.int32), escapes.astype("<u8"))


def decode(packed: Packed, start: int, stop: int) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    first_block = start // BLOCK_SIZE
    end_block = -(-stop // BLOCK_SIZE)
    words = packed.words[
        packed.block_offsets[first_block] : packed.block_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = counts_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        word_starts = offsets[word_idx]
        payload = words[word_idx]
        bits = BITS[selector]
        for slot in range(COUNTS[selector]):
            values[word_starts + slot] = (payload >> (slot * bits)) & ((1 << bits) - 1)
        if selector == ESCAPE:
            values[word_starts] = packed.escapes[values[word_starts]]
    return values[start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    # Clear the bit below the highest set bit so the float conversion cannot round up to the next power of two.
    widths = np.frexp((values & ~(values >> 1)).astype(np.float64))[1].astype(np.uint8)
    blocks = np.pad(
        widths, (0, -len(widths) % BLOCK_SIZE), constant_values=_NEVER_FITS
    ).reshape(-1, BLOCK_SIZE)
    lookahead = np.pad(blocks, ((0, 0), (0, COUNTS[-1])), constant_values=_NEVER_FITS)
    max_widths = np.zeros_like(blocks)
    selectors = np.zeros_like(blocks)
    prev_count = 0
    # If a selector fits, so do all lower ones, so counting the selectors that fit gives the highest.
    for count, bits in zip(COUNTS[1:], BITS[1:]):
        for shift in range(prev_count, count):
            np.maximum(
                max_widths, lookahead[:, shift : shift + BLOCK_SIZE], out=max_widths
            )
        prev_count, fits = count, max_widths <= bits
        if not fits.any():
            break
        selectors += fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
