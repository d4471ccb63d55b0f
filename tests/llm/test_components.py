import random

import pytest

from flatworth.llm.components import connected_components
from flatworth.session import create_local_df
from tests.llm.support import reference_connected_components


def make_chain_edges(length):
    nodes = random.Random(0).sample(range(10 * length), length)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "nothing": [],
    "loops, repeats and nulls": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None), (-5, 3)],
    "a chain": make_chain_edges(40),
    "joined hubs": [(500, i) for i in range(1000)]
    + [(3000, i) for i in range(2000, 3000)]
    + [(999, 2999)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_reference(spark, name):
    actual = connected_components(
        create_local_df(spark, GRAPHS[name], "a bigint, b bigint")
    ).collect()
    roots = reference_connected_components(
        [edge for edge in GRAPHS[name] if None not in edge]
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
