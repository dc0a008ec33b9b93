"""Per-tile posting list merging to find near-duplicate document groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import (
    chunk_slices,
    from_lists,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    union_components,
)
from tripmill.llm.minhash import COORDINATES, colliding_pairs, is_similar

_VALUES_PER_BATCH = 1 << 19
_POSTINGS_PER_BATCH = 1 << 16


class _TileDocuments:
    """Flattened document arrays for one side (probes or members) of a batch of tiles."""

    def __init__(self, docs_by_tile: pa.ListArray) -> None:
        entries = docs_by_tile.flatten()
        self.tiles = parent_indices(docs_by_tile.value_lengths().to_numpy())
        self.doc_ids = entries.field("doc_id").to_numpy()
        self.groups = entries.field("group").to_numpy()
        self.signatures = from_lists(entries.field("signature"))[0].reshape(
            -1, COORDINATES
        )
        self.shingles, self.sizes = from_lists(entries.field("shingles"))
        self.shingle_offsets = counts_to_offsets(self.sizes)
        tokens, self.token_counts = from_lists(entries.field("tokens"))
        # Add the tile index to each key so that posting lists are scoped to their tile.
        self.lists = mix64(tokens.view(np.uint64)) + np.repeat(
            self.tiles, self.token_counts
        ).view(np.uint64)


def merge_lists(
    tiles: pa.RecordBatch, threshold: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges ``(a, b)`` between groups, connecting each tile's ``probes`` to similar ``members``.

    Candidates come from the posting lists of the prefix tokens. Collisions in the skipped lists are counted by
    comparing signatures directly, and pairs that reach ``threshold`` are verified against their shingle sets.
    """
    sides = _TileDocuments(tiles["probes"]), _TileDocuments(tiles["members"])
    tile_sizes = sum(
        np.bincount(side.tiles, side.sizes + COORDINATES, len(tiles)) for side in sides
    )
    for chunk in chunk_slices(tile_sizes.astype(np.int64), _VALUES_PER_BATCH):
        yield _find_links(tiles[chunk], threshold, percent)


def _find_links(tiles: pa.RecordBatch, threshold: int, percent: int) -> pa.RecordBatch:
    probes = _TileDocuments(tiles["probes"])
    members = _TileDocuments(tiles["members"])
    in_main_group = members.groups == tiles["main_group"].to_numpy()[members.tiles]
    groups, probe_groups, member_groups = _factorize_jointly(
        probes.groups, members.groups
    )
    overlap_counter = _OverlapCounter(probes, members)
    roots = np.arange(len(groups))
    for a, b in _iter_candidate_pairs(probes, members):
        is_canonical_pair = in_main_group[b] | (probes.doc_ids[a] < members.doc_ids[b])
        needs_check = is_canonical_pair & (
            roots[probe_groups[a]] != roots[member_groups[b]]
        )
        a, b = colliding_pairs(
            probes.signatures,
            members.signatures,
            a[needs_check],
            b[needs_check],
            threshold,
        )
        similar = is_similar(
            overlap_counter.count(a, b), probes.sizes[a] + members.sizes[b], percent
        )
        union_components(roots, probe_groups[a[similar]], member_groups[b[similar]])
    is_merged = roots != np.arange(len(groups))
    return pa.record_batch({"a": groups[is_merged], "b": groups[roots[is_merged]]})


def _iter_candidate_pairs(
    probes: _TileDocuments, members: _TileDocuments
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct (probe, member) index pairs that share a posting list, ordered by probe."""
    order = np.argsort(members.lists)
    posting_keys = members.lists[order]
    postings = parent_indices(members.token_counts)[order]
    starts = np.searchsorted(posting_keys, probes.lists, "left")
    lengths = np.searchsorted(posting_keys, probes.lists, "right") - starts
    probe_indices = parent_indices(probes.token_counts)
    token_offsets = counts_to_offsets(probes.token_counts)
    for chunk in chunk_slices(
        np.diff(counts_to_offsets(lengths)[token_offsets]), _POSTINGS_PER_BATCH
    ):
        token_slice = slice(token_offsets[chunk.start], token_offsets[chunk.stop])
        member_indices = postings[
            concat_ranges(starts[token_slice], lengths[token_slice])
        ]
        packed_pairs = np.sort(
            np.repeat(probe_indices[token_slice], lengths[token_slice]) << 32
            | member_indices
        )
        yield np.divmod(packed_pairs[run_starts(packed_pairs)], 1 << 32)


class _OverlapCounter:
    """Counts shared shingles by building a mask per probe and looking up its candidates' shingles in it."""

    def __init__(self, probes: _TileDocuments, members: _TileDocuments) -> None:
        self._probes, self._members = probes, members
        distinct_shingles, self._probe_codes, self._member_codes = _factorize_jointly(
            probes.shingles, members.shingles
        )
        self._marks = np.zeros(len(distinct_shingles), bool)

    def count(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        overlaps = np.zeros(len(a), np.int64)
        offsets = self._probes.shingle_offsets
        for start, end in pairwise([*run_starts(a), len(a)]):
            probe_codes = self._probe_codes[offsets[a[start]] : offsets[a[start] + 1]]
            sizes = self._members.sizes[b[start:end]]
            member_codes = self._member_codes[
                concat_ranges(self._members.shingle_offsets[b[start:end]], sizes)
            ]
            self._marks[probe_codes] = True
            overlaps[start:end] = np.add.reduceat(
                self._marks[member_codes], counts_to_offsets(sizes)[:-1], dtype=np.int64
            )
            self._marks[probe_codes] = False
        return overlaps


def _factorize_jointly(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode both arrays together, returning the distinct values and each array's codes."""
    encoded = pa.array(np.concatenate([left, right])).dictionary_encode()
    return encoded.dictionary.to_numpy(), *np.split(
        encoded.indices.to_numpy(), [len(left)]
    )
