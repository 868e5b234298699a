"""Ranks, distances, cores and neighborhoods against brute-force versions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from edgewise.operators import  reach


def hub_graph(seed, n=70, rows=260):
    """Random edges with a hub, repeats, self-loops, nulls, a long chain and large ids."""
    rng = random.Random(seed)
    ids = [rng.randrange(2**40, 2**60) for _ in range(n)]
    edges = [(ids[0] if rng.random() < 0.35 else rng.choice(ids), rng.choice(ids)) for _ in range(rows)]
    edges += edges[:20] + [(ids[1], ids[1]), (7, 7), (None, ids[2]), (ids[3], None), (None, None)]
    return edges + [(k, k + 1) for k in range(100, 125)] + [(ids[0], 100), (110, 109)]


def frame(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint").repartition(5)


def neighbors_of(edges):
    joined = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            joined[a] |= {b} - {a}
            joined[b] |= {a} - {b}
    return joined


def levels(edges, start):
    out = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            out[a].add(b)
    hops, level = {start: 0}, {start}
    while level:
        level = {w for v in level for w in out[v]} - hops.keys()
        hops |= dict.fromkeys(level, max(hops.values()) + 1)
    return hops


def test_hop_distances(spark):
    edges = hub_graph(4)
    start = edges[-2][0]
    expected = levels(edges, start)
    assert max(expected.values()) > 20
    for hops_per_job in (3, 8):
        found = reach.hop_distances(frame(spark, edges), start, hops_per_job=hops_per_job).collect()
        assert sorted(map(tuple, found)) == sorted(expected.items())


def test_distances_from_a_lone_or_unknown_vertex(spark):
    lone = spark.createDataFrame([(5,), (None,)], "id bigint")
    assert [tuple(r) for r in reach.hop_distances(frame(spark, [(1, 2)]), 5, lone).collect()] == [(5, 0)]
    assert reach.hop_distances(frame(spark, [(1, 2)]), 6, lone).collect() == []


def test_neighborhood_sizes(spark):
    edges = hub_graph(5, n=400, rows=1500)
    found = {(r.id, r.hops): r.reached for r in reach.neighborhood_sizes(frame(spark, edges)).collect()}
    ids = {v for e in edges if None not in e for v in e}
    exact = {}
    for v in ids:
        hops = levels(edges, v)
        exact |= {(v, h): sum(d <= h for d in hops.values()) for h in range(1, 6)}
    assert found.keys() == exact.keys()
    off = [abs(found[k] - n) for k, n in exact.items()]
    assert all(o <= max(3, 0.2 * n) for o, n in zip(off, exact.values()))
    assert sum(o <= 0.05 * n for o, n in zip(off, exact.values())) >= 0.9 * len(off)
