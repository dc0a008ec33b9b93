"""Encode texts as arrays of 8-bit symbols, normalizing case, punctuation and whitespace."""

from __future__ import annotations

import sys
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import counts_to_offsets

SPACE, PADDING, UNKNOWN = range(3)
_FIRST_LETTER = 3


class EncodedTexts(NamedTuple):
    """An encoded batch. Text ``t`` is ``symbols[offsets[t]:offsets[t + 1]]``, with one space after each run of letters."""

    symbols: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray  # Code point offset of each symbol in the concatenated input
    text_starts: np.ndarray  # Code point offset of each text in the concatenated input


class Alphabet:
    """Case-insensitive mapping from the letters in a sample to symbols. Unseen letters map to ``UNKNOWN``.

    The vocabulary is capped at ``size`` symbols; beyond that, rarer letters reuse the symbols of more frequent ones.
    """

    def __init__(self, sample: str, size: int, with_digits: bool = False) -> None:
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        is_letter = (
            np.strings.isalnum(characters)
            if with_digits
            else np.strings.isalpha(characters)
        )
        self._symbols = np.where(is_letter, UNKNOWN, SPACE).astype(np.uint8)
        vocab: dict[str, int] = {}
        for character, _ in Counter(sample).most_common():
            if not is_letter[ord(character)]:
                continue
            folded = character.upper().lower()
            symbol = vocab.setdefault(
                folded, _FIRST_LETTER + len(vocab) % (size - _FIRST_LETTER)
            )
            self._symbols[
                [
                    ord(variant)
                    for variant in (character, character.upper(), folded)
                    if len(variant) == 1
                ]
            ] = symbol
        self.size = min(size, _FIRST_LETTER + len(vocab))

    def spell(self, texts: pa.Array) -> EncodedTexts:
        """Encode texts as symbols. Nulls and texts without letters produce no symbols."""
        decoded = [
            text.decode(errors="replace")
            for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
        ]
        symbols = self._symbols.take(
            np.frombuffer(" ".join([*decoded, ""]).encode("utf-32-le"), "<u4")
        )
        keep_mask = symbols != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        source_indices = np.flatnonzero(keep_mask)
        text_starts = counts_to_offsets([len(text) + 1 for text in decoded])
        return EncodedTexts(
            symbols.take(source_indices),
            np.searchsorted(source_indices, text_starts),
            source_indices,
            text_starts,
        )
