"""Checks of adjacency input that is meant to describe an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.graph import declared_ids


def undeclared_neighbors(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(id, mentions, sources)``: targets that never have a line of their own, with the
    number of edges naming them and the number of distinct sources that do.

    Edges to declared ids are removed first; the remaining edges are shuffled once by
    target, and the (target, source) grouping reuses that partitioning."""
    undeclared = edges.join(declared_ids(adjacency).withColumnRenamed("id", "dst"), on="dst", how="left_anti")
    per_pair = undeclared.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("sources")
    )


def repeated_adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``(id, lines, identical_lines, neighbors)`` for ids with two or more lines:
    the number of lines, lines minus distinct neighbor lists (order matters), and the
    total neighbor entries. Lines are first grouped by (id, list), which both counts
    copies and collapses identical lists before the per-id step."""
    per_list = adjacency.groupBy("id", "neighbors").agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_list.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lists"),
        F.sum(F.col("copies") * F.size("neighbors")).cast("bigint").alias("neighbors"),
    )
    return per_id.where(F.col("lines") >= 2).select(
        "id", "lines", (F.col("lines") - F.col("distinct_lists")).alias("identical_lines"), "neighbors"
    )


def one_way_edges(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(src, dst, has_line)``: distinct listed edges src->dst (src != dst) whose reverse
    is not listed, and whether dst has a line of its own.

    Each edge is keyed by its unordered endpoint pair with a direction flag, so one
    shuffle finds which directions exist."""
    e = edges.where(F.col("src") != F.col("dst"))
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    forward = F.col("src") == lo
    pairs = e.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.max(forward.cast("int")).alias("fwd"), F.max((~forward).cast("int")).alias("bwd")
    )
    one_way = pairs.where(F.col("fwd") + F.col("bwd") == 1).select(
        F.when(F.col("fwd") == 1, F.col("lo")).otherwise(F.col("hi")).alias("src"),
        F.when(F.col("fwd") == 1, F.col("hi")).otherwise(F.col("lo")).alias("dst"),
    )
    declared = declared_ids(adjacency).select(F.col("id").alias("dst"), F.lit(True).alias("has_line"))
    return one_way.join(declared, on="dst", how="left").select(
        "src", "dst", F.coalesce(F.col("has_line"), F.lit(False)).alias("has_line")
    )
