"""Hand-built inputs with known results for each computation."""

import pytest

from edgewise.operators import components as cc
from edgewise.operators import degrees as deg
from edgewise.operators import graph
from edgewise.sources import text
from tests.conftest import lines_df


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_degree_distribution_counts_rows_not_neighbors(spark):
    edges = text.parse_edges(lines_df(spark, ["1,2", "1,3", "1,3", "2,2", "2,4", "3,1", "5,1"]))
    assert rows(deg.degree_distribution(edges), "degree", "num_vertices") == [(1, 2), (2, 1), (3, 1)]


def test_dirty_edges_lenient_groups_null_sources(spark):
    # Made-up malformed lines for the test.
    lines = lines_df(spark, ["1,2", "1,x", "2,3,99", "x,4", "", "5"])
    edges = text.parse_edges(lines, strict=False)
    assert rows(deg.degree_distribution(edges), "degree", "num_vertices") == [(0, 1), (1, 2), (2, 1)]


def test_dirty_edges_strict_raises_naming_the_line(spark):
    lines = lines_df(spark, ["1,2", "1,x"])
    with pytest.raises(Exception, match="f.txt:2 '1,x'"):
        deg.degree_distribution(text.parse_edges(lines)).collect()


ADJACENCY_CASES = {
    "basic": (["0,1,2", "1,0", "2,0", "3,4", "4,3,", "9"], [(0, 3), (3, 2), (9, 1)], [(0, 3), (3, 2)], [(0, 3), (3, 2), (9, 1)]),
    "path": (
        ["0,1", "1,0,2", "2,1,3", "3,2,4", "4,3,5", "5,4,6", "6,5,7", "7,6"],
        [(0, 6), (1, 1), (2, 1)],
        [(0, 6), (1, 1), (2, 1)],
        [(0, 8)],
    ),
    "one_way": (["2,1", "1"], [(1, 1), (2, 1)], [(1, 1), (2, 1)], [(1, 1), (2, 1)]),
    "undeclared": (["5,1"], [(5, 2)], [(1, 1), (5, 1)], [(5, 2)]),
    "repeated": (["1,3", "3,4", "3,5", "4", "5"], [(1, 4)], [(1, 4)], [(1, 4)]),
}


@pytest.mark.parametrize("case", sorted(ADJACENCY_CASES))
def test_component_sizes(spark, case):
    lines, five_declared, five_edges, converged = ADJACENCY_CASES[case]
    adjacency = text.parse_adjacency(lines_df(spark, lines))
    edges = graph.to_edges(adjacency)
    labels, _ = cc.propagate_labels(edges, graph.declared_ids(adjacency), rounds=5)
    assert rows(cc.component_sizes(labels), "component", "size") == five_declared
    labels, _ = cc.propagate_labels(edges, deg.vertices(edges), rounds=5)
    assert rows(cc.component_sizes(labels), "component", "size") == five_edges
    labels = cc.propagate_to_convergence(edges, graph.declared_ids(adjacency))
    assert rows(cc.component_sizes(labels), "component", "size") == converged
    labels, _ = cc.propagate_labels(edges, graph.declared_ids(adjacency), rounds=None)
    assert rows(cc.component_sizes(labels), "component", "size") == converged


def cells(spark, lines):
    return text.parse_matrix(lines_df(spark, lines))
