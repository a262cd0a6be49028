"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

from shoplens.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _labels(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.root for r in connected_components(df).collect()}


def test_random_graph_with_chain_hub_and_odd_edges(spark):
    random.seed(5)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(180)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a chain
    edges += [(5000, 5001 + i) for i in range(400)]  # one hub
    edges += [(7, 7), (None, 3), (5000, 5001), (5000, 5001)]
    assert _labels(spark, edges) == _union_find(edges)


def test_no_edges_give_no_nodes(spark):
    assert _labels(spark, []) == {}
