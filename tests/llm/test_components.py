import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.components import connected_components, build_spanning_forest
from tests.llm.brute_force import components
from tests.support import collect_sorted_rows


def expected_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    component_by_node = components({node for edge in edges for node in edge}, edges)
    return sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_spanning_forest_maps_nodes_to_component_minimum(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert list(zip(*build_spanning_forest(src, dst))) == expected_roots(edges)


def test_connected_components_merges_long_chains_and_large_stars(large_scale_spark):
    chain = random.Random(0).sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(2**62, leaf) for leaf in range(100, 900)],
        (7_000, 7_000),
    ]
    table = pa.table(list(zip(*edges, *edges, (None, 1))), ["a", "b"])
    components_df = connected_components(large_scale_spark.createDataFrame(table))
    assert collect_sorted_rows(components_df) == expected_roots(edges)
