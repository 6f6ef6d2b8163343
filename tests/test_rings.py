"""Rings of a directed graph against a search from every node. All edges are made up for the test."""

from __future__ import annotations

import random

from larder.operators.rings import rings


def _expected(edges: list[tuple]) -> set[tuple]:
    ahead: dict[int, set] = {}
    for a, b in edges:
        if a is not None and b is not None:
            ahead.setdefault(a, set()).add(b)
    reached = {}
    for node in ahead:
        seen, queue = set(), [node]
        while queue:
            new = ahead.get(queue.pop(), set()) - seen
            seen |= new
            queue += new
        reached[node] = seen
    groups = {node: {other for other in seen | {node} if other == node or node in reached.get(other, ())} for node, seen in reached.items()}
    return {(node, min(group), len(group)) for node, group in groups.items() if len(group) > 1}


def test_rings_equal_a_search_from_every_node(spark):
    rng = random.Random(3)
    edges = [(5, 6), (6, 7), (7, 5), (7, 8), (8, 9), (9, 7), (1, 5), (9, 2), (2, 3), (4, 4), (3, None), (None, 3), (5, 6)]
    edges += [(20 + k, 20 + (k + 1) % 9) for k in range(9)] + [(28, 5), (40, 41), (41, 40), (41, 42), (42, 43), (43, 42)]
    edges += [(100 + rng.randrange(80), 100 + rng.randrange(80)) for _ in range(110)]
    table = spark.createDataFrame(edges, "src long, dst long")
    got = [tuple(row) for row in rings(table).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(edges)
    assert {(5, 5, 5), (8, 5, 5), (42, 42, 2)} <= set(got)
    assert sorted(map(tuple, rings(table.selectExpr("dst as src", "src as dst")).collect())) == sorted(got)


def test_no_rings(spark):
    for edges in ([], [(1, 1), (1, 2), (2, 3), (1, 3)]):
        found = rings(spark.createDataFrame(edges, "src long, dst long"))
        assert found.columns == ["node", "ring", "members"] and found.count() == 0
