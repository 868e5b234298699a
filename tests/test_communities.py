"""Communities against all possible splits of a small graph, and against planted ones."""

from collections import defaultdict

from edgewise.operators.communities import communities


def modularity(pairs, community):
    inside, degrees = 0, defaultdict(int)
    for a, b in pairs:
        inside += community[a] == community[b]
        degrees[community[a]] += 1
        degrees[community[b]] += 1
    return inside / len(pairs) - sum((d / 2 / len(pairs)) ** 2 for d in degrees.values())


def all_splits(ids):
    """Every split of ``ids``, as the number of the part of each."""
    splits = [{}]
    for v in ids:
        splits = [s | {v: part} for s in splits for part in range(max(s.values(), default=-1) + 2)]
    return splits


def found(spark, edges, ids=()):
    rows = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(3)
    out = communities(rows, spark.createDataFrame([(i,) for i in ids], "id bigint")).collect()
    community = {r.id: r.community for r in out}
    assert len(out) == len(community)
    joined, members = defaultdict(set), defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            joined[a].add(b), joined[b].add(a)
    for v, c in community.items():
        members[c].add(v)
    for name, group in members.items():
        assert name == min(group)
        reached, new = {name}, [name]
        while new:
            near = (joined[new.pop()] & group) - reached
            reached |= near
            new += near
        assert reached == group
    return community


def test_no_split_of_a_small_graph_is_much_better(spark):
    pairs = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (4, 6), (6, 7), (7, 8), (2, 8)]
    best = max(modularity(pairs, split) for split in all_splits(range(1, 9)))
    # Repeats, the other direction, self-loops and null ends change nothing.
    edges = pairs + [(2, 1), (1, 2), (5, 5), (None, 3), (20, None)]
    community = found(spark, edges, [30])
    assert community[20] == 20 and community[30] == 30
    assert modularity(pairs, community) >= best - 0.03


def test_planted_communities_are_found(spark):
    base = 2**53 + 1
    groups = [[base + 10 * g + i for i in range(6)] for g in range(12)]
    pairs = [(a, b) for group in groups for a in group for b in group if a < b]
    pairs += [(groups[g][0], groups[g - 1][1]) for g in range(12)]
    planted = {v: group[0] for group in groups for v in group}
    assert modularity(pairs, found(spark, pairs)) >= modularity(pairs, planted) - 0.03


def test_graph_without_pairs(spark):
    assert found(spark, [(4, 4), (None, 5)], [6]) == {4: 4, 5: 5, 6: 6}
