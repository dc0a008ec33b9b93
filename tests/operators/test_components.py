from itertools import pairwise
from random import Random

from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows
from tripmill.operators.components import connected_components


def test_connected_components_match_brute_force(spark):
    rng = Random(1)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(1_000, leaf) for leaf in range(900, 1_000)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges = chain_edges + star_edges + random_edges + [(5_000, 5_000)]

    expected: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(*(component for component in expected if component & edge))
        expected = [component for component in expected if not component & edge] + [
            merged
        ]

    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    actual = collect_rows(
        components_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual)
