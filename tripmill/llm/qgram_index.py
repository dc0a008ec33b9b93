"""Approximate matching of short items in long texts, using q-gram filtering and banded alignment.

A window of ``m`` symbols that matches with ``k`` edits retains at least ``m + 1 - q * (k + 1)`` of its
q-grams, on at most ``k + 1`` adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams are
counted in overlapping bands of diagonals, first for a whole item and then for each of its windows, and only
the windows that reach that bound are aligned. The filter is therefore lossless compared with exhaustive
alignment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripmill.llm.alphabet import PADDING, Alphabet, EncodedTexts
from tripmill.llm.arrays import (
    chunk_slices,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

Q = 8  # symbols per q-gram, which fit in one 64-bit integer
_SLOTS_PER_GRAM = 16
_HITS_AT_ONCE = 1 << 19
_GRAM_BATCH_SIZE = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 13
_OVER_BUDGET = np.iinfo(np.int16).max


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: an item matches if any of its windows does, with at most ``edit_percent`` of symbols edited.

    Symbols are letters, digits and one space between words. Windows are ``window`` symbols long and start at
    every symbol, so that is the shortest partial quote guaranteed to be found, regardless of word count.
    A ``stride`` above 1 skips start positions and may miss quotes shorter than ``window + stride - 1`` symbols.
    Items shorter than ``window`` form a single window. Those under ``shortest`` could occur by chance and never match.
    """

    window: int = 78
    stride: int = 1
    edit_percent: int = 10
    shortest: int = 24

    def __post_init__(self) -> None:
        if not (Q <= self.shortest <= self.window and self.stride >= 1):
            raise ValueError(f"need {Q} <= shortest <= window, and a positive stride")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edits allowed in a window, capped so that at least one q-gram stays intact."""
        return np.minimum(length * self.edit_percent // 100, length // Q - 1)

    def window_count(self, length: np.ndarray | int) -> np.ndarray:
        """Return the number of windows in an item of ``length`` symbols."""
        return 1 + -(-np.maximum(length - self.window, 0) // self.stride)


class QGramIndex:
    """An inverted index of item q-grams that ignores case, punctuation and spacing."""

    def __init__(self, items: pa.Array, rule: MatchRule) -> None:
        self.rule = rule
        self.alphabet = Alphabet(
            "".join(items.drop_null().to_pylist()), size=256, with_digits=True
        )
        self._symbols, self._offsets, *_ = self.alphabet.spell(items)
        lengths = np.diff(self._offsets) - 1
        self._lengths = lengths = np.where(lengths >= rule.shortest, lengths, 0)
        self._window = np.minimum(lengths, rule.window)
        self._least_hits = self._window + 1 - Q * (rule.budget(self._window) + 1)
        self.window_counts = rule.window_count(lengths)
        # A band is two adjacent strips of diagonals, so every match lies entirely within some band.
        self._most_edits = int(rule.budget(rule.window))
        self._strip_bits = self._most_edits.bit_length()
        self._longest = int(lengths.max(initial=0))

        counts = np.maximum(lengths - Q + 1, 0)
        item_idx = parent_indices(counts)
        positions = concat_ranges(0, counts)
        grams = _extract_qgrams(self._symbols)[self._offsets[item_idx] + positions]
        self._slot_bits = max(len(grams) * _SLOTS_PER_GRAM, 2).bit_length() - 1
        slots = self._slots(grams)
        order = np.argsort(slots, kind="stable")
        self._gram_items = item_idx[order]
        self._gram_places = positions[order]
        self._slot_starts = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_starts) > 0

    def search(self, texts: pa.Array) -> pa.Table:
        """Return the ``text``, ``item`` and ``window`` indices of each match, possibly with duplicates.

        ``edits`` is the alignment cost. The match ends before code point ``end`` and begins within
        ``edits`` symbols of ``start``.
        """
        encoded = self.alphabet.spell(texts)
        text_idx, item_idx, diagonal = self._dense_bands(encoded)
        matches = []
        for band_chunk in chunk_slices(self._lengths[item_idx], _GRAM_BATCH_SIZE) or [
            slice(0, 0)
        ]:
            band, window = self._dense_windows(
                encoded, item_idx[band_chunk], diagonal[band_chunk]
            )
            for window_chunk in chunk_slices(
                np.ones_like(band), _WINDOW_BATCH_SIZE
            ) or [slice(0, 0)]:
                band_idx = band_chunk.start + band[window_chunk]
                matches.append(
                    self._verify(
                        encoded,
                        text_idx[band_idx],
                        item_idx[band_idx],
                        diagonal[band_idx],
                        window[window_chunk],
                    )
                )
        return pa.concat_tables(matches)

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        """Hash q-grams to slots. Collisions add false hits, which at worst cost an extra alignment."""
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._slot_bits)).view(
            np.int64
        )

    def _dense_bands(
        self, encoded: EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and first diagonal of each band that meets the hit threshold.

        A diagonal is the position in the batch's symbols at which the item would start.
        """
        slots = self._slots(_extract_qgrams(encoded.symbols))
        positions = np.flatnonzero(self._occupied.take(slots))
        slot_starts = self._slot_starts.take(slots[positions])
        counts = self._slot_starts.take(slots[positions] + 1) - slot_starts
        text_idx = parent_indices(np.diff(np.searchsorted(positions, encoded.offsets)))
        num_items = len(self._lengths)
        num_strips = ((len(encoded.symbols) + self._longest) >> self._strip_bits) + 2

        bands = [np.empty(0, np.int64)]
        for chunk in chunk_slices(counts, _HITS_AT_ONCE):
            # Overlap chunks by the length of a match, so that one chunk contains all of its hits.
            chunk = slice(chunk.start, chunk.stop + self.rule.window + self._most_edits)
            gram_idx = concat_ranges(slot_starts[chunk], counts[chunk])
            hit_idx = chunk.start + parent_indices(counts[chunk])
            strip = (
                positions[hit_idx] + self._longest - self._gram_places[gram_idx]
            ) >> self._strip_bits
            keys = np.sort(
                (text_idx[hit_idx] * num_items + self._gram_items[gram_idx])
                * num_strips
                + strip
            )
            starts = run_starts(keys)
            keys, hit_counts = keys[starts], np.diff(starts, append=len(keys))
            hit_counts[:-1] += hit_counts[1:] * (np.diff(keys) == 1)
            bands.append(
                keys[hit_counts >= self._least_hits[keys // num_strips % num_items]]
            )
        pair_key, strip = np.divmod(np.unique(np.concatenate(bands)), num_strips)
        return (
            *np.divmod(pair_key, max(num_items, 1)),
            (strip << self._strip_bits) - self._longest,
        )

    def _dense_windows(
        self, encoded: EncodedTexts, item_idx: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band and window indices of each window that meets the hit threshold within that band."""
        width = 2 << self._strip_bits
        # Pad each item's q-grams to cover the band's last diagonal. No window counts hits in the padding.
        sizes = self._lengths[item_idx] - Q + width
        item_grams = _get_qgrams_at(
            self._symbols, concat_ranges(self._offsets[item_idx], sizes)
        )
        text_grams = _get_qgrams_at(encoded.symbols, concat_ranges(diagonal, sizes))
        is_hit = item_grams == text_grams
        for shift in range(1, width):
            is_hit[:-shift] |= item_grams[:-shift] == text_grams[shift:]

        counts = self.window_counts[item_idx]
        cumulative_hits = counts_to_offsets(is_hit)
        band = parent_indices(counts)
        window = concat_ranges(0, counts)
        starts = counts_to_offsets(sizes)[band] + self._places(item_idx[band], window)
        hit_counts = (
            cumulative_hits[starts + self._window[item_idx[band]] - Q + 1]
            - cumulative_hits[starts]
        )
        is_candidate = hit_counts >= self._least_hits[item_idx[band]]
        return band[is_candidate], window[is_candidate]

    def _places(self, item_idx: np.ndarray, window: np.ndarray) -> np.ndarray:
        return np.minimum(
            window * self.rule.stride, self._lengths[item_idx] - self._window[item_idx]
        )

    def _verify(
        self,
        encoded: EncodedTexts,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        diagonal: np.ndarray,
        window: np.ndarray,
    ) -> pa.Table:
        """Verify each candidate window by aligning it within its band."""
        window_start = self._places(item_idx, window)
        length = self._window[item_idx]

        # A band starts at its first hits, but earlier edits may shift the alignment further left.
        origin = diagonal + window_start - self._most_edits
        width = self._most_edits + (2 << self._strip_bits)
        positions = origin + np.arange(self.rule.window + width)[:, None]
        text_start = encoded.offsets[text_idx]
        text_end = encoded.offsets[text_idx + 1] - 1
        regions = np.where(
            (positions >= text_start) & (positions < text_end),
            encoded.symbols.take(positions, mode="clip"),
            PADDING,
        )
        patterns = self._symbols.take(
            self._offsets[item_idx]
            + window_start
            + np.arange(self.rule.window)[:, None],
            mode="clip",
        )
        edits, ends = _banded_edit_distance(
            patterns, regions, length, self.rule.budget(length), width
        )

        is_match = edits < _OVER_BUDGET
        end = (origin + ends)[is_match]
        span = np.clip(
            [end - length[is_match], end - 1],
            text_start[is_match],
            text_end[is_match] - 1,
        )
        first_char, last_char = (
            encoded.sources[span] - encoded.text_starts[text_idx[is_match]]
        )
        columns = {"text": text_idx, "item": item_idx, "window": window, "edits": edits}
        return pa.table(
            {name: values[is_match] for name, values in columns.items()}
            | {"start": first_char, "end": last_char + 1}
        )


def _extract_qgrams(symbols: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(symbols) - Q + 1, 0), "<u8", symbols, strides=(1,))


def _get_qgrams_at(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the q-grams at ``positions``. Out-of-range positions are clamped, at worst costing an extra alignment."""
    grams = _extract_qgrams(symbols)
    return grams[positions.clip(0, len(grams) - 1)]


def _banded_edit_distance(
    patterns: np.ndarray,
    regions: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of the best substring match for each ``patterns`` column in its region.

    Alignments are restricted to the first ``width`` diagonals and terminate early once they exceed ``max_edits``.
    """
    edits = np.full(len(lengths), _OVER_BUDGET, np.int64)
    ends = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    costs = np.zeros((width, len(lengths)), np.int16)
    for row in range(len(patterns)):
        deletion_costs = costs[1:] + 1
        costs += (
            regions[row : row + width].take(active, axis=1) != patterns[row, active]
        )
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for insertions in (1 << power for power in range(width.bit_length() - 1)):
            np.minimum(
                costs[insertions:],
                costs[:-insertions] + insertions,
                out=costs[insertions:],
            )
        min_costs = costs.min(axis=0)
        is_complete = lengths[active] == row + 1
        within_budget = min_costs <= max_edits[active]
        is_match = is_complete & within_budget
        edits[active[is_match]], ends[active[is_match]] = min_costs[
            is_match
        ], row + 1 + costs[:, is_match].argmin(axis=0)
        if not (still_active := within_budget & ~is_complete).all():
            active = active[still_active]
            costs = costs.compress(still_active, axis=1)
        if not len(active):
            break
    return edits, ends
