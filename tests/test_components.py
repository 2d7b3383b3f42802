"""Connected components against a union-find on small graphs."""

import random

from cadenza.operators.components import connected_components


def smallest_reachable(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_chains_stars_loops_and_random_graphs(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    rng.shuffle(chain)
    star = [(2000, 2000 + i) for i in range(1, 50)] + [(2100, 2049)]
    loose = [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    odd = [(5, 5), (None, 7), (8, None), (9, 10), (9, 10), (10, 9)]
    edges = chain + star + loose + odd
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable(edges)
    assert len(found) == len({r.node for r in found})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
