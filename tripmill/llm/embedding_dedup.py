"""Near-duplicate embeddings, by an exact dual traversal of a cover tree.

The top of the tree is a table per level: a ball that holds too many vectors for one task is divided
among centres far from each other, until every cell fits. Joins traverse these levels and drop the pairs
of balls that their radii show to be out of reach. Below that, each cell is a tree of halving radii, and
tasks go on with the traversal for the pairs of cells that are left.

A cell may be in reach of all others, so its tree is never copied for a partner. The trees are stored once,
several to a grove, and tasks read them from there side by side: the disk needed follows the vectors rather
than the pairs of cells, at the price of scanning the stored groves once for each of their partitions.

The result is exact whatever the data, but the cost is not. Radii prune well where vectors are clustered
or of low intrinsic dimension. Where they are spread evenly over many dimensions, no balls are far apart
and the work approaches that of blocked matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    chunk_slices,
    from_lists,
    counts_to_offsets,
    concat_ranges,
    mix64,
    union_components,
)
from tripmill.llm.corpus import bounded_sample, lowest_reachable, deduplicate_by_key
from tripmill.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
    normalize_rows,
)
from tripmill.llm.runtime import map_batches, stage_and_free_shuffles, ship_package
from tripmill.scratch import Stager, rolling_stage

COSINE_THRESHOLD = 0.95
CELL_VALUES = 1 << 19
_FULL_CELLS_PER_SHARD = 4
_MAX_CHILDREN = 32
_CENTRE_CANDIDATES = 256
_TIE_TOLERANCE = 1e-12
_PAIRS_PER_BATCH = 1 << 20


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """Group the vectors that are chained by a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` to other vectors, the lowest id of its group as ``component_id``, and
    ``kept`` for that one. Equal vectors link with each other. A vector that is null, empty or zero, or
    has a null or non-finite component, links with nothing, and nor do vectors of different lengths.
    ``cell_values`` bounds the components that a cell holds, and has no effect on the result.

    Rows without an id are left out, and rows that share one are a single vector, the greatest. Columns
    other than ``vec_id`` and ``embedding`` are ignored, and no rows give no rows.
    """
    vectors = _deduplicate_by_vec_id(embeddings)
    with rolling_stage(vectors.sparkSession) as replace:
        distinct = stage_and_free_shuffles(_distinct_vectors(vectors), replace)
        repeated = distinct.filter("copies > 1").withColumnRenamed("vec_id", "original")
        equals = stage_and_free_shuffles(
            vectors.join(repeated, "embedding").drop("embedding")
        )
        groves = _build_shards(distinct, threshold, cell_values, replace)
    link = "original long, n_links long, linked_to long"
    links = stage_and_free_shuffles(
        map_batches(
            _read_shard_pairs(groves),
            partial(_summarize_links, threshold=threshold),
            link,
        )
    )
    counts = links.groupBy("original").agg(F.sum("n_links").alias("n_links"))
    components = lowest_reachable(
        links.selectExpr("original AS a", "linked_to AS b")
    ).toDF("original", "lowest")

    members = vectors.select("vec_id").join(equals, "vec_id", "left")
    members = members.withColumn("original", F.coalesce("original", "vec_id"))
    outcomes = members.join(counts, "original", "left").join(
        components, "original", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    lowest = F.coalesce("lowest", "original")
    return outcomes.select(
        "vec_id",
        n_links.alias("n_links"),
        lowest.alias("component_id"),
        (lowest == F.col("vec_id")).alias("kept"),
    )


def similar_pairs(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """The links themselves, as ids ``a < b``. Equal vectors appear as their lowest id.

    Rows are treated as in :func:`near_duplicate_vectors`, which suits dense clusters better: their pairs
    are as many as the square of their size.
    """
    with rolling_stage(embeddings.sparkSession) as replace:
        distinct = stage_and_free_shuffles(
            _distinct_vectors(_deduplicate_by_vec_id(embeddings)), replace
        )
        groves = _build_shards(distinct, threshold, cell_values, replace)
    return map_batches(
        _read_shard_pairs(groves),
        partial(_find_pairs, threshold=threshold),
        "a long, b long",
    )


def _deduplicate_by_vec_id(embeddings: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    usable = vectors.filter(finite & F.exists("embedding", lambda value: value != 0))
    return usable.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )


def _build_shards(
    distinct: DataFrame, threshold: float, cell_values: int, replace: Stager
) -> DataFrame:
    """Stored rows of a few ``cells`` with their ``trees``, and for each the ``partners`` to be searched from it.

    Each pair of cells within reach of each other is listed once. ``replace`` stages the vectors level by level.
    """
    ship_package(distinct.sparkSession)
    # Each length of vector has its own root, which is the whole sphere. A cell is named by its path.
    points = distinct.select(
        F.size("embedding").cast("string").alias("cell"),
        "vec_id",
        "copies",
        "embedding",
    )
    capacity = F.greatest(F.lit(2), F.floor(cell_values / F.max(F.size("embedding"))))
    parts = F.ceil(F.count("*") / capacity).alias("parts")
    centre = F.lit(None).cast("array<double>").alias("centre")
    balls = stage_and_free_shuffles(
        points.groupBy("cell").agg(parts, F.lit(2.0).alias("radius"), centre)
    )
    pairs = balls.selectExpr("cell AS a", "cell AS b")
    grove_count = _shard_count(balls)

    while not (crowded := balls.filter("parts > 1").select("cell", "parts")).isEmpty():
        # Stored without their centres, the balls are known to be small, and joining them moves no vectors.
        crowded = stage_and_free_shuffles(crowded)
        placed = points.join(crowded, "cell", "left_anti")
        divided = stage_and_free_shuffles(
            _split_oversized_cells(points, crowded).unionByName(
                placed, allowMissingColumns=True
            ),
            replace,
        )
        points = divided.select(points.columns)
        moved = divided.filter("parent IS NOT NULL")
        children = moved.groupBy("parent", "cell").agg(
            parts,
            F.max("distance").alias("radius"),
            F.first("centre", ignorenulls=True).alias("centre"),
        )
        level = stage_and_free_shuffles(
            children.unionByName(
                balls.filter("parts = 1").withColumn("parent", F.col("cell"))
            )
        )
        pairs = _find_candidate_child_pairs(pairs, level, threshold)
        balls = level.drop("parent")

    def grove(cell: str) -> Column:
        return F.pmod(F.xxhash64(cell), F.lit(grove_count))

    # All pairs between two groves go the same way round, so that each grove leads to about half of the others.
    a, b = grove("a"), grove("b")
    one_way = pairs.filter(
        F.when(a == b, F.col("a") <= F.col("b")).otherwise(
            (a < b) == ((a + b) % 2 == 0)
        )
    )
    members = points.withColumn("grove", grove("cell"))
    searches = one_way.withColumn("grove", a)
    schema = "cells array<string>, trees array<binary>, partners array<array<string>>"
    return stage_and_free_shuffles(
        members.groupBy("grove")
        .cogroup(searches.groupBy("grove"))
        .applyInArrow(_build_shard_trees, schema)
    )


def _shard_count(roots: DataFrame) -> int:
    """Enough groves for two to fit a task, and for their pairs to keep all cores busy."""
    full_cells = roots.agg(F.sum("parts")).first()[0] or 0
    cores = roots.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(full_cells / _FULL_CELLS_PER_SHARD, math.sqrt(2 * cores)))


def _read_shard_pairs(groves: DataFrame) -> DataFrame:
    """Each grove beside each one that holds partners of its cells, read from their files without a shuffle."""
    others = groves.selectExpr("cells AS other_cells", "trees AS other_trees").hint(
        "shuffle_replicate_nl"
    )
    return groves.join(
        others, F.arrays_overlap(F.flatten("partners"), "other_cells"), "cross"
    )


def _split_oversized_cells(points: DataFrame, crowded: DataFrame) -> DataFrame:
    """Move the points of crowded balls into child balls. Each ball is worked on in parts that fit a task."""
    members = points.join(crowded, "cell")
    lot = F.xxhash64("vec_id", "cell")
    candidates = stage_and_free_shuffles(
        bounded_sample(members, "cell", _CENTRE_CANDIDATES, "vec_id")
    )
    for_each_part = candidates.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    in_parts = members.withColumn("part", F.pmod(lot, F.col("parts")))
    schema = f"{points.schema.toNullable().toDDL()}, parent string, distance double, centre array<double>"
    return (
        in_parts.groupBy("cell", "part")
        .cogroup(for_each_part.groupBy("cell", "part"))
        .applyInArrow(_assign_to_nearest_centre, schema)
    )


def _assign_to_nearest_centre(members: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("place")
    choices = _unit_vectors(candidates)
    parent = candidates["cell"][0].as_py()
    centres = _sample_farthest_points(
        choices, min(_MAX_CHILDREN, 2 * candidates["parts"][0].as_py())
    )
    cosines = (_unit_vectors(members) if len(members) else choices[:0]) @ centres.T
    # Ties go by lot, so that even vectors too close to tell apart are divided.
    salt = np.arange(len(centres), dtype=np.uint64) + np.uint64(
        _MAX_CHILDREN * len(parent)
    )
    lots = (
        mix64(mix64(members["vec_id"].to_numpy().view(np.uint64))[:, None] + salt)
        / 2.0**64
    )
    nearest = (cosines + _TIE_TOLERANCE * lots).argmax(axis=1)
    first_members = set(np.unique(nearest, return_index=True)[1])
    centre_once = [
        centres[child] if row in first_members else None
        for row, child in enumerate(nearest)
    ]
    return pa.table(
        {
            "cell": pa.array([f"{parent}/{child}" for child in nearest], pa.string()),
            **{name: members[name] for name in ("vec_id", "copies", "embedding")},
            "parent": members["cell"],
            "distance": chord_distance(cosines[np.arange(len(nearest)), nearest]),
            "centre": pa.array(centre_once, pa.list_(pa.float64())),
        }
    )


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each the farthest from those before it.

    The first is at the rim too: one in the middle would draw most members, and leave them for another level.
    """
    chosen = [(points @ points[0]).argmin()]
    nearest = points @ points[chosen[0]]
    while len(chosen) < count:
        chosen.append(nearest.argmin())
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def _find_candidate_child_pairs(
    pairs: DataFrame, level: DataFrame, threshold: float
) -> DataFrame:
    def side(name: str) -> DataFrame:
        return level.select(
            F.col("parent").alias(name),
            F.struct("cell", "radius", "centre").alias(f"of_{name}"),
        )

    squares = F.zip_with("of_a.centre", "of_b.centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(
        F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    )
    gap = distance - F.col("of_a.radius") - F.col("of_b.radius")
    # A root that was never divided has no centre and so no gap, but every cell is in reach of itself.
    in_reach = (F.col("of_a.cell") == F.col("of_b.cell")) | (
        gap <= float(chord_distance(threshold)) + TOLERANCE
    )
    near = pairs.join(side("a"), "a").join(side("b"), "b").filter(in_reach)
    return near.selectExpr("of_a.cell AS a", "of_b.cell AS b")


def _raw_vectors(rows: pa.Table) -> np.ndarray:
    return from_lists(rows["embedding"].combine_chunks())[0].reshape(len(rows), -1)


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    return normalize_rows(_raw_vectors(rows))


def _build_shard_trees(members: pa.Table, searches: pa.Table) -> pa.Table:
    cells = members["cell"].unique().to_pylist()
    trees = [
        _build_serialized_tree(members.filter(pc.equal(members["cell"], cell)))
        for cell in cells
    ]
    partners = [
        searches["b"].filter(pc.equal(searches["a"], cell)).to_pylist()
        for cell in cells
    ]
    return pa.table({"cells": [cells], "trees": [trees], "partners": [partners]})


def _build_serialized_tree(cell: pa.Table) -> bytes:
    """The tree of a cell, stored with its vectors as given: in double precision, floats would take twice the room."""
    cell = cell.sort_by("vec_id")
    given = _raw_vectors(cell)
    ids = cell["vec_id"].to_numpy()
    tree = CoverTree.build(
        normalize_rows(given), np.column_stack([ids, cell["copies"].to_numpy()])
    )
    return tree._replace(
        points=given[np.searchsorted(ids, tree.labels[:, 0])]
    ).to_bytes()


def _iter_search_tasks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict[str, CoverTree], list[tuple[str, str]]]]:
    """For each pair of groves, the trees needed there by cell, and the pairs of cells to be searched."""
    for number in range(len(batch)):
        (row,) = batch.slice(number, 1).to_pylist()
        stored = dict(
            zip(
                row["cells"] + row["other_cells"],
                row.pop("trees") + row.pop("other_trees"),
            )
        )
        others, trees = set(row["other_cells"]), {}
        pairs = [
            (a, b)
            for a, partners in zip(row["cells"], row["partners"])
            for b in partners
            if b in others
        ]
        for cell in sorted({cell for pair in pairs for cell in pair}):
            tree = CoverTree.from_bytes(stored.pop(cell))
            trees[cell] = tree._replace(points=normalize_rows(tree.points))
        yield trees, pairs
        trees.clear()


def _find_pairs(batch: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    for left, right in (
        (trees[a], trees[b])
        for trees, pairs in _iter_search_tasks(batch)
        for a, b in pairs
    ):
        for a, b in find_similar_node_pairs(left, right, threshold):
            rows, b = concat_ranges(left.start[a], left.sizes(a)), np.repeat(
                b, left.sizes(a)
            )
            for part in chunk_slices(right.sizes(b), _PAIRS_PER_BATCH):
                partners = right.sizes(b[part])
                one = left.labels[np.repeat(rows[part], partners), 0]
                other = right.labels[concat_ranges(right.start[b[part]], partners), 0]
                once = (one < other) | (left is not right)
                yield pa.record_batch(
                    {
                        "a": np.minimum(one, other)[once],
                        "b": np.maximum(one, other)[once],
                    }
                )


def _summarize_links(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each pair of groves, how many links each vector has there, and one vector of those it is chained to."""
    for trees, pairs in _iter_search_tasks(batch):
        shift = dict(
            zip(trees, counts_to_offsets([len(tree.points) for tree in trees.values()]))
        )
        ids, copies = np.concatenate([tree.labels for tree in trees.values()]).T
        copies_before = counts_to_offsets(copies)
        leaders = np.arange(len(ids))
        own_copies = np.zeros_like(copies)
        # Nodes are runs of points, so what applies to a node is noted at its two ends and summed up afterwards.
        link_steps, chain_steps = np.zeros((2, len(ids) + 1), np.int64)
        for cell, partner in pairs:
            left, right = trees[cell], trees[partner]
            if left is right:
                own_copies[shift[cell] : shift[cell] + len(left.points)] = left.labels[
                    :, 1
                ]
            for a, b in find_similar_node_pairs(left, right, threshold):
                one = (shift[cell] + left.start[a], shift[cell] + left.end[a])
                other = (shift[partner] + right.start[b], shift[partner] + right.end[b])
                union_components(leaders, one[0], other[0])
                for (start, end), (first, last) in (
                    [(one, other)] if left is right else [(one, other), (other, one)]
                ):
                    _add_range_deltas(
                        link_steps,
                        start,
                        end,
                        copies_before[last] - copies_before[first],
                    )
                    _add_range_deltas(chain_steps, start + 1, end, 1)
        chained = np.flatnonzero(np.cumsum(chain_steps))
        union_components(leaders, chained - 1, chained)
        n_links = np.cumsum(link_steps)[:-1] - own_copies
        linked = n_links > 0
        yield pa.record_batch(
            {
                "original": ids[linked],
                "n_links": n_links[linked],
                "linked_to": ids[leaders[linked]],
            }
        )


def _add_range_deltas(
    steps: np.ndarray, start: np.ndarray, end: np.ndarray, amount: np.ndarray | int
) -> None:
    np.add.at(steps, start, amount)
    np.subtract.at(steps, end, amount)
