"""Label propagation and connected components against brute-force versions."""

import random
from collections import defaultdict

import pytest

from edgewise.operators import components as cc
from edgewise.operators import degrees as deg
from edgewise.operators import graph


def brute_labels(edges, seeds, rounds=None):
    """Smallest seed reaching each vertex within ``rounds`` edges (any number if None)."""
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    label = {}
    for s in sorted(seeds):
        depth = {s: 0}
        todo = [s]
        while todo:
            u = todo.pop()
            if rounds is not None and depth[u] >= rounds:
                continue
            for v in out[u]:
                if v not in depth or depth[v] > depth[u] + 1:
                    depth[v] = depth[u] + 1
                    todo.append(v)
        for v in depth:
            label.setdefault(v, s)
    return label


def brute_rounds(edges, seeds):
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    label = {s: s for s in seeds}
    stats = []
    while True:
        new = dict(label)
        for u, c in label.items():
            for v in out[u]:
                if v not in new or c < new[v]:
                    new[v] = c
        changed = sum(1 for v in new if label.get(v) != new[v])
        if not changed:
            return stats
        label = new
        stats.append((len(stats) + 1, changed, len(label)))


def union_find(edges, ids):
    parent = {v: v for v in ids}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in ids}


def random_graph(seed, n=60, m=90, ids_above=2**40):
    rng = random.Random(seed)
    ids = [ids_above + rng.randrange(10**6) for _ in range(n)]
    edges = []
    for _ in range(m):
        a, b = rng.choice(ids), rng.choice(ids)
        edges.append((a, b))
        if rng.random() < 0.7:
            edges.append((b, a))
    chain = rng.sample(ids, 12)
    edges += list(zip(chain, chain[1:]))
    edges += [edges[0], (ids[0], ids[0])]
    seeds = set(rng.sample(ids, n // 2)) | {ids_above + 10**6 + 1}
    return edges, seeds


def as_dict(df):
    return {r.id: r.component for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_propagation_matches_brute_force(spark, seed):
    edges, seeds = random_graph(seed)
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    s = spark.createDataFrame([(v,) for v in seeds], "id bigint")
    for rounds in (2, 5):
        labels, _ = cc.propagate_labels(e, s, rounds=rounds)
        assert as_dict(labels) == brute_labels(edges, seeds, rounds)
    expected = brute_labels(edges, seeds)
    labels, stats = cc.propagate_labels(e, s, rounds=None, count_labeled=True)
    assert as_dict(labels) == expected
    assert [(x.round, x.changed, x.labeled) for x in stats] == brute_rounds(edges, seeds)
    assert as_dict(cc.propagate_to_convergence(e, s)) == expected
    salted, _ = cc.propagate_labels(e, s, rounds=None, tasks=50)
    assert as_dict(salted) == expected
    for small in (0, 10**9):
        # With 10**9 every round whose frontier is under a tenth of the labels uses change sets.
        labels, stats = cc.propagate_labels(e, s, rounds=None, count_labeled=True, small_frontier_rows=small)
        assert as_dict(labels) == expected
        assert [(x.round, x.changed, x.labeled) for x in stats] == brute_rounds(edges, seeds)
        labels, _ = cc.propagate_labels(e, s, rounds=3, small_frontier_rows=small)
        assert as_dict(labels) == brute_labels(edges, seeds, 3)


@pytest.mark.parametrize("seed", [4, 5])
def test_undirected_components_match_union_find(spark, seed):
    edges, _ = random_graph(seed)
    ids = {v for e in edges for v in e} | {7, 8}
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = as_dict(cc.connected_components(e, spark.createDataFrame([(v,) for v in ids], "id bigint")))
    assert got == union_find(edges, ids)


def test_long_path_components(spark):
    rng = random.Random(9)
    path = rng.sample(range(10**9), 300)
    edges = list(zip(path, path[1:]))
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = as_dict(cc.connected_components(e, spark.createDataFrame([(v,) for v in path], "id bigint")))
    assert set(got.values()) == {min(path)}


def test_round_limit_raises(spark):
    edges = [(i, i + 1) for i in range(10)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    s = spark.createDataFrame([(0,)], "id bigint")
    with pytest.raises(cc.NotConvergedError):
        cc.propagate_labels(e, s, rounds=None, max_rounds=9)
    labels, _ = cc.propagate_labels(e, s, rounds=None, max_rounds=10)
    assert len(as_dict(labels)) == 11


def test_resume_from_saved_rounds(spark, scratch):
    edges, seeds = random_graph(11)
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    s = spark.createDataFrame([(v,) for v in seeds], "id bigint")
    state = f"{scratch}/rounds"
    first, _ = cc.propagate_labels(e, s, rounds=2, state_dir=state)
    assert as_dict(first) == brute_labels(edges, seeds, 2)
    resumed, _ = cc.propagate_labels(e, s, rounds=5, state_dir=state)
    assert as_dict(resumed) == brute_labels(edges, seeds, 5)
    again, _ = cc.propagate_labels(e, s, rounds=5, state_dir=state)
    assert as_dict(again) == brute_labels(edges, seeds, 5)


def test_graph_steps(spark):
    adjacency = spark.createDataFrame([(1, [2, 2]), (2, [1]), (2, [3]), (4, [])], "id bigint, neighbors array<bigint>")
    edges = graph.to_edges(adjacency)
    seeds = graph.seed_labels(graph.declared_ids(adjacency))
    assert sorted(tuple(r) for r in graph.messages(edges, seeds).collect()) == [(1, 2), (2, 1), (2, 1), (3, 2)]
    assert sorted(tuple(r) for r in graph.propagate_once(edges, seeds).collect()) == [(1, 1), (2, 1), (3, 2), (4, 4)]
    assert sorted(tuple(r) for r in graph.triplets(edges, seeds).collect()) == [(1, 2, 1, 2), (1, 2, 1, 2), (2, 1, 2, 1)]
    merged = {r.id: r.neighbors for r in graph.with_neighbors(seeds, adjacency).collect()}
    assert merged == {1: [2, 2], 2: [1, 3], 4: []}
    sizes = {r.component: r.size for r in cc.component_sizes(graph.propagate_once(edges, seeds)).collect()}
    assert sum(sizes.values()) == 4
    assert sorted(r.id for r in deg.vertices(edges).collect()) == [1, 2, 3]


def test_undirected_components_resume_after_stop(spark, scratch):
    rng = random.Random(12)
    path = rng.sample(range(10**9), 200)
    edges = list(zip(path, path[1:]))
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    ids = spark.createDataFrame([(v,) for v in path], "id bigint")
    state = f"{scratch}/cc"
    with pytest.raises(cc.NotConvergedError):
        cc.connected_components(e, ids, max_rounds=1, state_dir=state)
    got = as_dict(cc.connected_components(e, ids, state_dir=state))
    assert set(got.values()) == {min(path)}


def test_two_hop_walks_with_split_middles(spark):
    rng = random.Random(5)
    hub = 2**53 + 1
    edges = [(rng.randrange(20), hub) for _ in range(30)] + [(hub, rng.randrange(20)) for _ in range(30)]
    edges += [(rng.randrange(20), rng.randrange(20)) for _ in range(60)] + [(None, 1), (1, None)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    expected = {}
    for a, b in edges:
        for c, d in edges:
            if a is not None and d is not None and b is not None and b == c:
                expected[(a, d)] = expected.get((a, d), 0) + 1
    for split in (False, True):
        got = {(r.src, r.dst): r.walks for r in graph.two_hop_walks(e, split_hot_keys=split, tasks=50).collect()}
        assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_changes_on_table(spark, data_dir, folder):
    import os

    import duckdb

    from edgewise.plans import table_queries

    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    edges, seeds = [], set()
    for (line,) in duckdb.sql(f"SELECT line FROM read_parquet('{root}/adjacency_lines.parquet')").fetchall():
        tokens = [int(t.strip()) for t in line.rstrip(",").split(",")]
        seeds.add(tokens[0])
        edges += [(tokens[0], n) for n in tokens[1:]]
    got = [tuple(r) for r in table_queries.label_changes_per_round(spark, root).orderBy("round").collect()]
    assert got == brute_rounds(edges, seeds)


def test_change_set_round_equals_full_round(spark):
    edges, seeds = random_graph(21)
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    prepared, hot = cc.prepare_edges(e, tasks=50)
    labels = spark.createDataFrame([(v, v) for v in seeds], "id bigint, component bigint")
    frontier = labels
    for _ in range(4):
        full = sorted(tuple(r) for r in cc.propagation_round(prepared, hot, labels, frontier).collect())
        changes = cc.round_changes(prepared, hot, labels, frontier)
        applied = sorted(tuple(r) for r in cc.apply_changes(labels, changes).collect())
        assert applied == full
        labels = spark.createDataFrame([(i, c) for i, c, _ in full], "id bigint, component bigint")
        frontier = spark.createDataFrame([(i, c) for i, c, ch in full if ch], "id bigint, component bigint")
