"""Test the chain operators against a naive node-by-node traversal."""

import random
from collections import Counter

import pytest

from kioskflow.operators.chains import chain_ends, chain_flows
from tests.support import assert_same_rows, create_df

LINKS_SCHEMA = "graph string, node bigint, next bigint, own bigint"


def generate_shuffled_cycle(length, tail=0):
    nodes = random.Random(length).sample(range(100), length + tail)
    return dict(zip(nodes, [*nodes[1:], nodes[tail]]))


def generate_random_graph(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, *range(42)]) for node in range(40)}


CASES = {
    "ends only": [{1: None, 2: 2, 3: 99}],
    "long chain": [{node: node + 1 for node in range(33)}],
    "bare cycles": [generate_shuffled_cycle(length) for length in (2, 3, 8, 21)],
    "long tail": [generate_shuffled_cycle(2, tail=17)],
    "random": [generate_random_graph(seed) for seed in range(20)],
}


def reference_traversal(graph_id, graph):
    terminals, flows = {}, Counter()
    for start in graph:
        path = [start]
        while graph[path[-1]] in graph and graph[path[-1]] not in path:
            path.append(graph[path[-1]])
        reaches_cycle = graph[path[-1]] in path[:-1]
        terminals[start] = (None, None) if reaches_cycle else (path[-1], len(path) - 1)
        flows.update(dict.fromkeys(path, start + 1))
    return [(graph_id, node, *terminals[node], node + 1, flows[node]) for node in graph]


@pytest.mark.parametrize("case", CASES)
def test_chain_ends_and_flows_match_reference_traversal(spark, case):
    graphs = {str(index): graph for index, graph in enumerate(CASES[case])}
    rows = [
        (graph_id, node, next_node, node + 1)
        for graph_id, graph in graphs.items()
        for node, next_node in graph.items()
    ]
    links_df = create_df(spark, LINKS_SCHEMA, rows)
    expected = [
        row
        for graph_id, graph in graphs.items()
        for row in reference_traversal(graph_id, graph)
    ]

    assert_same_rows(chain_flows(links_df, ["graph"]), expected)
    assert_same_rows(chain_ends(links_df, ["graph"]), [row[:4] for row in expected])
