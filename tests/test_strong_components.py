"""Strongly connected components against mutual reachability."""

import random
from collections import defaultdict

from edgewise.operators.strong_components import strongly_connected_components


def reached(out, start):
    seen, todo = {start}, [start]
    while todo:
        todo = [w for v in todo for w in out[v] if w not in seen and not seen.add(w)]
    return seen


def check(spark, edges, ids):
    out, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            out[a].add(b)
            back[b].add(a)
    known = {v for v in [*ids, *(v for e in edges for v in e)] if v is not None}
    expected = sorted((v, min(reached(out, v) & reached(back, v))) for v in known)
    found = strongly_connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint"), spark.createDataFrame([(v,) for v in ids], "id bigint")
    )
    assert sorted(tuple(r) for r in found.collect()) == expected
    return expected


def test_circles_paths_and_two_way_edges(spark):
    rng = random.Random(6)
    ids = [rng.randrange(2**40, 2**60) for _ in range(60)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(75)]
    edges += [(k, (k + 1 - 100) % 12 + 100) for k in range(100, 112)]  # a circle
    edges += [(k, k + 1) for k in range(200, 212)] + [(111, 200), (212, ids[0])]  # a path between components
    edges += [(a, b) for k in range(300, 306) for a, b in ((k, k + 1), (k + 1, k))] + [(5, 5), (None, 5), (300, 100)]
    expected = check(spark, edges, [*ids[:5], 9, None])
    assert len({c for _, c in expected}) < len(expected) - 15


def test_graphs_without_circles(spark):
    check(spark, [(1, 2), (2, 3), (1, 3)], [4])
    check(spark, [], [1, 2])
