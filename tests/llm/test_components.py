import random

import numpy as np
import pytest

from tablework.llm.components import connected_components, min_component_labels


def flood_fill_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("seed", range(5))
def test_in_memory_components_match_flood_fill(seed):
    a, b = np.random.default_rng(seed).integers(0, 300, (2, 250))
    expected = flood_fill_components(list(zip(a, b)))
    assert min_component_labels(300, a, b).tolist() == [
        expected.get(node, node) for node in range(300)
    ]


@pytest.mark.parametrize(
    "links_per_task", [25, 1000], ids=["contracted", "fits a task"]
)
def test_finds_chain_star_and_pair_components(frame, links_per_task):
    chain = random.Random(0).sample(range(1000, 2000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5, n) for n in range(100, 160)),
        (7, 8),
        (8, 7),
        (9, 9),
        (-3, 2**62),
    ]
    actual = dict(
        connected_components(frame("a long, b long", edges), links_per_task).collect()
    )
    expected = flood_fill_components(edges)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))
