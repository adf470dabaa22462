"""Tests for connected components on graphs with known components."""

import random

from oddsmith.operators.components import connected_components
from oddsmith.operators.frames import create_local_df
from oddsmith.sources.scratch import ScratchSpace


def test_finds_path_star_and_pair_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(160), 160)
    path = nodes[:40]
    star = nodes[40:140]
    pairs = list(zip(nodes[140:150], nodes[150:]))
    edges = [*zip(path, path[1:]), *((star[0], node) for node in star), *pairs]
    edges_df = create_local_df(spark, edges * 2, {"a": "bigint", "b": "bigint"})
    with ScratchSpace(spark) as scratch:
        actual = sorted(
            map(tuple, connected_components(edges_df, scratch, 60).collect())
        )
    node_roots = [
        (node, min(component))
        for component in (path, star, *pairs)
        for node in component
    ]
    assert actual == sorted((node, root) for node, root in node_roots if node != root)
