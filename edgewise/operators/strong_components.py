"""Strongly connected components: vertices that reach each other along directed edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import collapse_two_way_edges, propagate_labels
from edgewise.operators.degrees import vertices
from edgewise.session import new_work_dir
from edgewise.sources.stage import stage

# Times that loose ends are cut off before each search.
TRIMS = 4


def _trim(edges: DataFrame) -> DataFrame:
    """``edges`` without those that leave a vertex no edge leads to, or lead to one that none
    leaves: they lie on no circle."""
    entered = edges.select(F.col("dst").alias("src")).distinct()
    left = edges.select(F.col("src").alias("dst")).distinct()
    return edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def strongly_connected_components(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """``(id, component)``: each vertex of ``edges(src, dst)`` and ``vertex_ids(id)`` with the
    smallest id among those that it reaches and that reach it. Repeated edges and self-loops do not
    matter; a row with a null end only names its other vertex.

    Sets joined by two-way edges are collapsed first. Between them, each round gives every vertex
    the smallest id that reaches it. What carries its own id is the root of a component, made up of
    the vertices with this label that reach the root, found by going back along the edges. They are set aside,
    and the rest is searched again where edges join vertices of the same label. Loose ends are cut off
    before each round; a long path of one-way edges takes a round for every few of them."""
    base = new_work_dir(edges.sparkSession, "strong-components")
    # Ends of self-loops and of rows without the other end count as vertices too.
    ids = vertex_ids.select("id").dropna().unionByName(vertices(edges))
    groups, links = collapse_two_way_edges(edges, ids, base)
    links = links.distinct()
    found = None
    for r in count():
        folder = f"{base}/round={r:05d}"
        for _ in range(TRIMS):
            links = _trim(links)
        links = stage(links, f"{folder}/links")
        if links.isEmpty():
            break
        labels, _ = propagate_labels(links, vertices(links), rounds=None, state_dir=f"{folder}/forward")
        sources = labels.select(F.col("id").alias("src"), F.col("component").alias("src_label"))
        targets = labels.select(F.col("id").alias("dst"), F.col("component").alias("dst_label"))
        same = links.join(sources, "src").join(targets, "dst").where(F.col("src_label") == F.col("dst_label"))
        same = stage(same.select("src", "dst"), f"{folder}/same")
        roots = labels.where(F.col("id") == F.col("component"))
        backward = same.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        members, _ = propagate_labels(backward, rounds=None, state_dir=f"{folder}/backward", initial=roots)
        found = members if found is None else found.unionByName(members)
        links = same.join(members.select(F.col("id").alias("src")), "src", "left_anti")
        links = links.join(members.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst")
    if found is None:
        return groups.withColumnRenamed("group", "component")
    joined = groups.join(found.withColumnRenamed("id", "group"), "group", "left")
    return joined.select("id", F.coalesce("component", "group").alias("component"))
