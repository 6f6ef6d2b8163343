"""Estimated reach against exact searches, and an updated search index against a rebuilt one. All rows are made up for the test."""

from __future__ import annotations

import random
from larder.operators.reach import estimated_reach


def test_reach_is_close_on_chains_cycles_and_hubs(spark):
    rng = random.Random(8)
    edges = [(k, k + 1) for k in range(12)] + [(12, 5), (30, 30), (40, 41), (41, 40), (41, 0)]
    edges += [(50, 1000 + k) for k in range(9000)] + [(51, 50), (52, 51), (52, 60)]
    edges += [(2000 + rng.randrange(60), 2000 + rng.randrange(60)) for _ in range(70)] * 2
    got = {r["src"]: (r["direct"], r["reach"]) for r in estimated_reach(spark.createDataFrame(edges, "src long, dst long")).collect()}
    ahead: dict[int, set] = {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
    assert set(got) == set(ahead)
    for node in ahead:
        seen, queue = set(), [node]
        while queue:
            for other in ahead.get(queue.pop(), ()):
                if other not in seen:
                    seen.add(other)
                    queue.append(other)
        assert got[node][0] == len(ahead[node]) and abs(got[node][1] - len(seen)) <= 0.1 * len(seen), (node, got[node], len(seen))
