"""Communities: a split of a graph with many pairs inside its parts and few between them."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.cohesion import joined_pairs
from edgewise.operators.components import connected_components
from edgewise.operators.degrees import vertices
from edgewise.operators.rounds import SpreadEdges
from edgewise.session import new_work_dir
from edgewise.sources.stage import stage

# Sweeps in a row that may pass without raising the modularity before a level counts as settled.
PATIENCE = 2


def _sweep(spread: SpreadEdges, members: DataFrame, totals: DataFrame, ends: int, turn: int) -> DataFrame:
    """Let nodes move to the neighboring community that raises the modularity most.

    Returns ``(id, degree, community, held, wanted)``; ``held`` and ``wanted`` are the node's
    share of the modularity, times ``ends``, in its old and in its best community."""
    sent = spread.send(members)
    near = sent.groupBy("dst", "degree", "community").agg(
        F.sum("weight").alias("weight"), F.max(F.col("src") == F.col("dst")).alias("own")
    )
    others = F.col("total") - F.when(F.col("own"), F.col("degree")).otherwise(0)
    scored = near.join(totals, "community").withColumn("score", F.col("weight") - F.col("degree") * others / F.lit(float(ends)))
    # Half of the communities, others in each sweep, only take nodes in, and the other half only
    # give them away. So no two nodes swap places, and none follows one that leaves.
    takes = F.pmod(F.xxhash64("community", F.lit(turn)), F.lit(2)) == 0
    place = F.struct("score", "own", "community")
    best = scored.groupBy(F.col("dst").alias("id"), "degree").agg(
        F.max(F.when(F.col("own"), F.struct("score", "community", takes.alias("takes")))).alias("old"),
        F.max(F.when(takes | F.col("own"), place)).alias("new"),
        F.max("score").alias("wanted"),
    )
    stays = F.col("old.takes") | (F.col("new.score") <= F.col("old.score"))
    return best.select(
        "id",
        "degree",
        F.when(stays, F.col("old.community")).otherwise(F.col("new.community")).alias("community"),
        F.col("old.score").alias("held"),
        "wanted",
    )


def _settle(nodes: DataFrame, links: DataFrame, ends: int, min_gain: float, folder: str) -> DataFrame:
    """``(id, degree, community)`` once no more than ``min_gain`` of modularity is to be had by
    moving single nodes."""
    # A link from each node to itself, without weight, keeps its own community in sight.
    itself = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0).cast("bigint").alias("weight"), "degree")
    known = links.join(nodes.withColumnRenamed("id", "dst"), "dst").select("src", "dst", "weight", "degree").unionByName(itself)
    members = nodes.withColumn("community", F.col("id"))
    best, best_held, stale = members, float("-inf"), 0
    with SpreadEdges(known) as spread:
        for turn in count():
            totals = members.groupBy("community").agg(F.sum("degree").alias("total"))
            moved = stage(_sweep(spread, members.select("id", "community"), totals, ends, turn), f"{folder}/sweep={turn:05d}")
            held, wanted = moved.agg(F.sum("held"), F.sum("wanted")).first()
            if held > best_held + min_gain * ends:
                stale = 0
            else:
                stale += 1
            if held > best_held:
                best, best_held = members, held
            if wanted - held <= min_gain * ends or stale > PATIENCE:
                return best.select("id", "degree", "community")
            members = moved


def communities(edges: DataFrame, vertex_ids: DataFrame | None = None, min_gain: float = 2e-3) -> DataFrame:
    """``(id, community)``: each vertex of ``edges(src, dst)`` and ``vertex_ids(id)`` with the smallest
    id of its community. Two different vertices are joined when a row names both; direction, repeats
    and self-loops do not matter, and a row with a null end only names its other vertex.

    The modularity of the split is raised by local moves and contraction (Blondel et al., "Fast
    unfolding of communities in large networks", 2008): vertices move to the neighboring community that
    gains most, then each community becomes one node of a smaller graph, until none of them joins
    another. ``min_gain`` is the modularity that a level may leave to be had. At the end a community
    whose members are not linked inside it is taken apart, which never lowers the modularity."""
    spark = edges.sparkSession
    base = new_work_dir(spark, "communities")
    ids = vertices(edges) if vertex_ids is None else vertices(edges).unionByName(vertex_ids.select("id").dropna()).distinct()
    pairs = stage(joined_pairs(edges), f"{base}/pairs")
    ends = 2 * pairs.count()
    if not ends:
        return ids.select("id", F.col("id").alias("community"))
    one = F.lit(1).cast("bigint").alias("weight")
    links = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), one).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), one)
    )
    nodes = stage(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")), f"{base}/nodes")
    members = nodes.select("id", F.col("id").alias("node"))
    for level in count():
        folder = f"{base}/level={level:05d}"
        settled = _settle(nodes, links, ends, min_gain, folder)
        merged = stage(settled.groupBy(F.col("community").alias("id")).agg(F.sum("degree").alias("degree")), f"{folder}/nodes")
        if merged.count() == nodes.count():
            break
        group = settled.select(F.col("id").alias("node"), "community")
        members = stage(members.join(group, "node").select("id", F.col("community").alias("node")), f"{folder}/members")
        links = _between(links, group).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        links, nodes = stage(links, f"{folder}/links"), merged
    a = members.select(F.col("id").alias("a"), F.col("node").alias("a_node"))
    b = members.select(F.col("id").alias("b"), F.col("node").alias("b_node"))
    inside = pairs.join(a, "a").join(b, "b").where(F.col("a_node") == F.col("b_node"))
    linked = connected_components(inside.select(F.col("a").alias("src"), F.col("b").alias("dst")), ids, state_dir=f"{base}/linked")
    return linked.withColumnRenamed("component", "community")


def _between(links: DataFrame, group: DataFrame) -> DataFrame:
    """``links`` with each end replaced by its community, without those inside one."""
    for end in ("src", "dst"):
        named = group.select(F.col("node").alias(end), F.col("community").alias(f"{end}_group"))
        links = links.join(named, end)
    links = links.where(F.col("src_group") != F.col("dst_group"))
    return links.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"), "weight")
