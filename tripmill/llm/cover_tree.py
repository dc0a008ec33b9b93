"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs between two trees.

Each node is a ball centred on one of its points. Its children are balls of at most half its radius that cover
its points, and the first child shares its centre. This follows Beygelzimer, Kakade and Langford (2006),
but builds the tree top-down and uses each node's measured radius instead of the bound for its level.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import chunk_slices, parent_indices, concat_ranges, run_starts

# Rounding error in distances computed from dot products is far below this, so bounds padded by it are safe.
TOLERANCE = 1e-6
_SMALL_NODE_SIZE = 8
_PREFILTER_PAIR_THRESHOLD = 1024
_PAIRS_PER_BATCH = 4096
_PRODUCTS_PER_BATCH = 1 << 19
_TILE_SIZE = 512
_SPARSE_CANDIDATE_RATIO = 1 / 64

NodePairs = tuple[np.ndarray, np.ndarray]


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CoverTree(NamedTuple):
    """Array-backed cover tree.

    Node ``n`` holds ``points[start[n]:end[n]]``, with its centre first. Node 0 is the root; a leaf is its own child.
    """

    points: np.ndarray
    labels: np.ndarray  # one row per point
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, labels: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        while len(nodes) < len(spans):
            start, end = spans[len(nodes)]
            if end - start == 1:
                nodes.append((0.0, len(nodes), 1))
                continue
            members = points[order[start:end]]
            radius = np.linalg.norm(members - members[0], axis=1).max()
            should_cluster = len(members) > _SMALL_NODE_SIZE and radius > TOLERANCE
            centres = (
                _greedy_cover(members, radius / 2)
                if should_cluster
                else np.arange(len(members))
            )
            order[start:end] = order[start:end][np.argsort(centres, kind="stable")]
            child_starts = (start + run_starts(np.sort(centres))).tolist()
            nodes.append((radius, len(spans), len(child_starts)))
            spans.extend(zip(child_starts, [*child_starts[1:], end]))
        return cls(
            points[order],
            labels[order],
            *map(np.array, zip(*spans)),
            *map(np.array, zip(*nodes)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        buffer = io.BytesIO(data)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for field in self:
            np.save(buffer, field)
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.end[nodes] - self.start[nodes]

    def children(self, node: int) -> np.ndarray:
        return self.first_child[node] + np.arange(self.child_count[node])


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[NodePairs]:
    """Yield node pairs in which every left-right point pair has a cosine similarity of at least ``threshold``.

    Each matching point pair belongs to exactly one node pair. A node pair is pruned when its radii rule out
    any match, and emitted whole when they guarantee that all points match, so a dense cluster produces one
    node pair instead of a quadratic number of point pairs.
    """
    max_distance = float(chord_distance(threshold))

    def traverse(a: np.ndarray, b: np.ndarray) -> Iterator[NodePairs]:
        cosine = np.einsum("ij,ij->i", left.centres(a), right.centres(b))
        distance = chord_distance(cosine)
        radius_sum = left.radius[a] + right.radius[b] + TOLERANCE
        both_leaves = (left.sizes(a) == 1) & (right.sizes(b) == 1)
        is_self_pair = (a == b) & (left is right)
        all_close = np.where(
            both_leaves,
            (cosine >= threshold) | is_self_pair,
            distance + radius_sum <= max_distance,
        )
        if all_close.any():
            yield a[all_close], b[all_close]
        should_expand = (
            ~both_leaves & ~all_close & (distance - radius_sum <= max_distance)
        )
        for children in _child_pairs(
            left, right, a[should_expand], b[should_expand], max_distance
        ):
            yield from traverse(*children)

    return traverse(np.zeros(1, np.int64), np.zeros(1, np.int64))


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, making each uncovered point a new centre."""
    centres = np.full(len(points), -1)
    min_cosine = 1 - radius**2 / 2
    for block in chunk_slices(np.full(len(points), len(points)), _PRODUCTS_PER_BATCH):
        remaining = centres[block.start :]
        uncovered = block.start + np.flatnonzero(centres[block] < 0)
        for point, in_radius in zip(
            uncovered, points[uncovered] @ points[block.start :].T >= min_cosine
        ):
            if centres[point] < 0:
                remaining[in_radius & (remaining < 0)] = centres[point] = point
    return centres


def _child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, max_distance: float
) -> Iterator[NodePairs]:
    """Yield batches of child pairs for each node pair, prefiltering large cross products by matrix multiplication."""
    counts = left.child_count[a] * right.child_count[b]
    needs_prefilter = counts > _PREFILTER_PAIR_THRESHOLD
    for left_node, right_node in zip(a[needs_prefilter], b[needs_prefilter]):
        left_children = left.children(left_node)
        right_children = right.children(right_node)
        yield from _coalesce_batches(
            _find_nearby_balls(left, right, left_children, right_children, max_distance)
        )

    a = a[~needs_prefilter]
    b = b[~needs_prefilter]
    counts = counts[~needs_prefilter]
    for chunk in chunk_slices(counts, _PAIRS_PER_BATCH):
        pair_indices = chunk.start + parent_indices(counts[chunk])
        row, column = np.divmod(
            concat_ranges(0, counts[chunk]), right.child_count[b[pair_indices]]
        )
        yield left.first_child[a[pair_indices]] + row, right.first_child[
            b[pair_indices]
        ] + column


def _find_nearby_balls(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[NodePairs]:
    """Yield batches of all node pairs whose balls are within ``max_distance``, with a few false positives.

    Unit vectors x and y are at most p + q apart if x.y + pq + q*q/2 + p*p/2 >= 1, which is a single dot product
    with three extra coordinates. It is computed on sketches first, then on full vectors if too few pairs are pruned.
    """
    # Sort by radius to group the large balls, so most tiles contain none of them and have no candidate pairs.
    left_nodes = left_nodes[np.argsort(left.radius[left_nodes], kind="stable")]
    right_nodes = right_nodes[np.argsort(right.radius[right_nodes], kind="stable")]
    x = left.centres(left_nodes)
    y = right.centres(right_nodes)
    p = left.radius[left_nodes] + max_distance + TOLERANCE
    q = right.radius[right_nodes]
    extra_x = np.column_stack([p, np.ones(len(p)), p * p / 2])
    extra_y = np.column_stack([q, q * q / 2, np.ones(len(q))])
    sketch_x = _sketch(x, extra_x)
    sketch_y = _sketch(y, extra_y)
    rounding_error = (
        sketch_x.shape[1]
        * np.finfo(np.float32).eps
        * (1 + (p.max() + q.max()) ** 2 / 2)
    )
    cutoff = np.float32(1 - 2 * rounding_error)
    for row_start, column_start in product(
        range(0, len(left_nodes), _TILE_SIZE), range(0, len(right_nodes), _TILE_SIZE)
    ):
        rows = slice(row_start, row_start + _TILE_SIZE)
        columns = slice(column_start, column_start + _TILE_SIZE)
        bounds = sketch_x[rows] @ sketch_y[columns].T
        if bounds.max() < cutoff:
            continue
        candidates = np.flatnonzero(bounds >= cutoff)
        if len(candidates) > _SPARSE_CANDIDATE_RATIO * bounds.size:
            candidates = np.flatnonzero(
                np.hstack([x[rows], extra_x[rows]])
                @ np.hstack([y[columns], extra_y[columns]]).T
                >= 1
            )
        for offset in range(0, len(candidates), _PAIRS_PER_BATCH):
            row, column = np.divmod(
                candidates[offset : offset + _PAIRS_PER_BATCH], bounds.shape[1]
            )
            yield left_nodes[rows][row], right_nodes[columns][column]


def _coalesce_batches(batches: Iterator[NodePairs]) -> Iterator[NodePairs]:
    """Merge small batches of node pairs into larger ones."""
    pending, pair_count = [], 0
    for batch in batches:
        pending.append(batch)
        pair_count += len(batch[0])
        if pair_count >= _PAIRS_PER_BATCH:
            yield tuple(np.hstack(pending))
            pending, pair_count = [], 0
    if pending:
        yield tuple(np.hstack(pending))


def _sketch(points: np.ndarray, extra_coords: np.ndarray) -> np.ndarray:
    """Build float32 sketches from the first third of each vector, the norm of its tail, and ``extra_coords``.

    By the Cauchy-Schwarz inequality, replacing the tails with their norms gives an upper bound on the dot product.
    """
    head, tail = np.hsplit(points, [points.shape[1] // 3 + 1])
    return np.hstack(
        [head, np.sqrt(np.einsum("ij,ij->i", tail, tail))[:, None], extra_coords],
        dtype=np.float32,
    )
