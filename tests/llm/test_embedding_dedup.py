from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.texts import collect_by_id, brute_force_components, with_clashing_columns
from tripmill.llm.cover_tree import CoverTree, find_similar_node_pairs, normalize_rows
from tripmill.llm.embedding_dedup import near_duplicate_vectors, similar_pairs
from tripmill.scratch import new_scratch_path, scratch_scope


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def brute_force_pairs(vectors, threshold=0.95):
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    return [(a, b) for a, b in np.argwhere(is_similar).tolist() if a < b]


def collect_dedup_results(embeddings_df, **options):
    return collect_by_id(
        near_duplicate_vectors(embeddings_df, **options),
        "n_links",
        "component_id",
        "kept",
    )


def plant(points):
    return CoverTree.build(normalize_rows(points), np.arange(len(points)))


def test_child_nodes_partition_parent_with_at_most_half_its_radius():
    tree = plant(np.random.default_rng(0).normal(size=(2000, 3)))
    for node in np.flatnonzero(tree.end - tree.start > 1):
        children = tree.children(node)
        points = tree.points[tree.start[node] : tree.end[node]]
        assert np.linalg.norm(points - points[0], axis=1).max() <= tree.radius[node]
        assert tree.radius[children].max() <= tree.radius[node] / 2 + 1e-9
        assert [*tree.start[children], tree.end[node]] == [
            tree.start[node],
            *tree.end[children],
        ]


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (4, 0.95), (40, 0.4)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    left, right = map(
        plant, np.random.default_rng(dimensions).normal(size=(2, 400, dimensions))
    )
    pair_counts = np.zeros((400, 400), int)
    for node_pairs in find_similar_node_pairs(left, right, threshold):
        for a, b in zip(*node_pairs):
            pair_counts[left.start[a] : left.end[a], right.start[b] : right.end[b]] += 1
    assert (
        pair_counts.any()
        and (pair_counts == (left.points @ right.points.T >= threshold)).all()
    )


def test_dense_cluster_yields_single_node_pair():
    tree = plant(1 + 0.01 * np.random.default_rng(0).normal(size=(3000, 16)))
    assert [
        (a.tolist(), b.tolist()) for a, b in find_similar_node_pairs(tree, tree, 0.95)
    ] == [([0], [0])]


def test_link_counts_and_components_match_brute_force_across_cells(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, 5))
    cluster_center = rng.normal(size=5)
    parallel_vectors = np.outer(np.arange(1, 121), random_vectors[0])
    vectors = rng.permutation(
        [
            *random_vectors,
            *[cluster_center] * 100,
            *(cluster_center + 0.1 * rng.normal(size=(200, 5))),
            *parallel_vectors,
        ]
    )
    pairs = brute_force_pairs(vectors)
    link_counts = Counter(node for pair in pairs for node in pair)
    component_ids = brute_force_components(range(len(vectors)), pairs)
    actual = collect_dedup_results(
        with_clashing_columns(create_embeddings_df(spark, enumerate(vectors.tolist()))),
        cell_values=500,
    )
    assert actual == {
        node: (link_counts[node], component_ids[node], component_ids[node] == node)
        for node in component_ids
    }


def test_similar_pairs_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 3))
    pairs_df = similar_pairs(
        create_embeddings_df(spark, enumerate(vectors.tolist())), cell_values=450
    )
    assert sorted(map(tuple, pairs_df.collect())) == brute_force_pairs(vectors)


def test_searches_mixed_dimensions_when_only_one_needs_partitioning(spark):
    vectors_4d = np.random.default_rng(3).normal(size=(150, 4))
    vectors_2d = np.array([[1, 1], [1, 1.01], [-1, 1]])
    pairs = brute_force_pairs(vectors_4d) + [
        (len(vectors_4d) + a, len(vectors_4d) + b)
        for a, b in brute_force_pairs(vectors_2d)
    ]
    vectors = vectors_4d.tolist() + vectors_2d.tolist()
    link_counts = Counter(node for pair in pairs for node in pair)
    component_ids = brute_force_components(range(len(vectors)), pairs)
    actual = collect_dedup_results(
        create_embeddings_df(spark, enumerate(vectors)), cell_values=400
    )
    assert actual[151] == (1, 150, False)
    assert actual == {
        node: (link_counts[node], component_ids[node], component_ids[node] == node)
        for node in component_ids
    }


@pytest.mark.parametrize("unused_dimensions", [0, 40])
def test_classifies_near_threshold_pairs_correctly_in_wide_trees(unused_dimensions):
    base, orthogonal = np.random.default_rng(4).normal(size=(2, 700, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosine = 0.95 + np.resize([1e-11, -1e-11], (700, 1))
    rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
    left, right = (
        plant(np.pad(vectors, [(0, 0), (unused_dimensions, 0)]))
        for vectors in (base, rotated)
    )
    pairs = [
        pair
        for a, b in find_similar_node_pairs(left, right, 0.95)
        for pair in zip(left.labels[left.start[a]], right.labels[right.start[b]])
    ]
    assert sorted(pairs) == [(row, row) for row in range(0, 700, 2)]


def test_overlapping_cells_are_stored_once_and_searched_without_shuffle(
    spark, configure
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 64)).astype(np.float32)
    vectors[:200] = vectors[-200:] + 0.3 * rng.normal(size=(200, 64))
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with scratch_scope(spark):
        pairs_df = similar_pairs(embeddings_df, cell_values=64 * 200)
        assert sorted(map(tuple, pairs_df.collect())) == brute_force_pairs(
            vectors.astype(np.float64)
        )
        scratch_files = Path(new_scratch_path(spark, "any")).parent.rglob("*.parquet")
        assert (
            vectors.nbytes
            < sum(file.stat().st_size for file in scratch_files)
            < 2 * vectors.nbytes
        )
    assert "Exchange" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [rows[-1], (None, [1.0, 1.0])]
    singletons = {
        vec_id: (0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    }
    assert collect_dedup_results(create_embeddings_df(spark, rows)) == singletons | {
        20: (1, 20, True),
        21: (1, 20, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(create_embeddings_df(spark, [])) == {}
