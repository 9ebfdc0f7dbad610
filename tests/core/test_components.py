"""Tests for connected components against a depth-first search reference implementation."""

import random
from collections import defaultdict

import pytest

from tallymill.operators.components import component_roots
from tests.support import assert_rows


def _reference_roots(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst):
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return [(node, root) for node, root in roots.items() if node != root]


def _assert_roots_match_reference(frame, edges):
    assert_rows(
        component_roots(frame("a int, b int", *edges), "a", "b"),
        _reference_roots(edges),
    )


def test_roots_match_reference_for_mixed_graph_topologies(frame):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    ordered_chain = [(node, node + 1) for node in range(200)]
    shuffled_chain = list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False))
    star = [(2999, leaf) for leaf in range(2000, 2100)]
    random_edges = [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]
    degenerate_edges = [
        (4000, 4000),
        (4001, None),
        (None, None),
        (4003, 4002),
        (4003, 4002),
        (4002, 4003),
    ]
    _assert_roots_match_reference(
        frame, ordered_chain + shuffled_chain + star + random_edges + degenerate_edges
    )


@pytest.mark.usefixtures("as_if_large")
def test_high_degree_node_with_shuffle_joins(frame):
    _assert_roots_match_reference(frame, [(500, leaf) for leaf in range(1000)])


def test_empty_graph(frame):
    _assert_roots_match_reference(frame, [])
