"""Graph reshaping and the single steps of minimum-label propagation.

Schemas: ``edges(src, dst)``, ``adjacency(id, neighbors ARRAY<BIGINT>)`` (one row per
text line; an id may have several) and ``labels(id, component)``. Edges are directed
and are never made symmetric unless a function says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators import skew
from edgewise.operators.products import summed_products
from edgewise.session import new_work_dir
from edgewise.sources.stage import stage


def to_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one directed edge per listed neighbor; repeats and self-loops
    stay, a lone id gives nothing."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def declared_ids(adjacency: DataFrame) -> DataFrame:
    """``(id)``: distinct ids that have at least one adjacency line."""
    return adjacency.select("id").distinct()


def seed_labels(vertex_ids: DataFrame) -> DataFrame:
    """``(id, component)``: each distinct vertex labeled with its own id."""
    return vertex_ids.select("id").distinct().select("id", F.col("id").alias("component"))


def messages(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, component)``: one message per edge whose source is labeled, addressed to
    the target and carrying the source's label. Repeated edges repeat messages; a hub's are split."""
    sent = skew.salted_join(edges, labels.withColumnRenamed("id", "src"), "src")
    return sent.select(F.col("dst").alias("id"), "component")


def label_candidates(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Bag union of the current labels and all incoming messages."""
    return labels.select("id", "component").unionByName(messages(edges, labels))


def propagate_once(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One synchronous round: each vertex with any candidate keeps the smallest one.
    Messages are reduced per target on the map side before the shuffle."""
    return label_candidates(edges, labels).groupBy("id").agg(F.min("component").alias("component"))


def triplets(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(src, dst, src_component, dst_component)`` for each edge whose two endpoints are
    labeled; repeated edges repeat."""
    src_l = labels.select(F.col("id").alias("src"), F.col("component").alias("src_component"))
    dst_l = labels.select(F.col("id").alias("dst"), F.col("component").alias("dst_component"))
    sent = skew.salted_join(edges, src_l, "src")
    return skew.salted_join(sent, dst_l, "dst").select("src", "dst", "src_component", "dst_component")


def improving_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Triplets along which the source label is lower than the target label, i.e. the
    edges that could still lower their target's label in the next round."""
    return triplets(edges, labels).where(F.col("src_component") < F.col("dst_component"))


def merged_neighbors(adjacency: DataFrame) -> DataFrame:
    """``(id, neighbors)``: one row per id with the neighbor entries of all its lines
    together, repeats kept, in ascending order so the result is deterministic. Lists are
    collected partially on the map side, so an id with many lines is merged from
    per-partition pieces."""
    return adjacency.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))


def with_neighbors(labels: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(id, component, neighbors)``: each labeled vertex with its merged neighbor list,
    or an empty list when it has no line or only lone-id lines."""
    merged = merged_neighbors(adjacency)
    joined = labels.join(merged, on="id", how="left")
    empty = F.array().cast("array<bigint>")
    return joined.select("id", "component", F.coalesce(F.col("neighbors"), empty).alias("neighbors"))


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct ordered pairs such that src->dst or dst->src is an edge."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def edges_to_adjacency(edges: DataFrame) -> DataFrame:
    """``(id, neighbors)`` from an edge list: rows with a null endpoint are dropped; one
    row per vertex listing the targets of its rows (repeats kept, ascending), and an
    empty list for vertices that only occur as targets."""
    kept = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    lists = kept.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    targets = kept.select(F.col("dst").alias("id")).distinct()
    only_targets = targets.join(lists.select("id"), on="id", how="left_anti")
    empty = F.array().cast("array<bigint>")
    return lists.unionByName(only_targets.select("id", empty.alias("neighbors")))


def two_hop_walks(edges: DataFrame, split_hot_keys: bool = True, tasks: int | None = None) -> DataFrame:
    """``(src, dst, walks)``: number of directed two-step walks ``src -> b -> dst`` over
    all middle vertices ``b``, i.e. the edge multiplicity matrix squared.

    Repeated edges are first collapsed to exact integer multiplicities, which shrinks the
    join; a middle vertex with a huge fan-in or fan-out is split across tasks."""
    m = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n")
    )
    if split_hot_keys:
        m = stage(m, f"{new_work_dir(edges.sparkSession, 'two-hop-walks')}/edges")
        first = m.select(F.col("src").alias("row"), F.col("dst").alias("key"), F.col("n").alias("a"))
        second = m.select(F.col("src").alias("key"), F.col("dst").alias("column"), F.col("n").alias("b"))
        walks = summed_products(first, second, tasks)
        return walks.select(F.col("row").alias("src"), F.col("column").alias("dst"), F.col("value").alias("walks"))
    first = m.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n1"))
    second = m.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("n").alias("n2"))
    return first.join(second, on="b", how="inner").groupBy(F.col("a").alias("src"), F.col("c").alias("dst")).agg(
        F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("walks")
    )


def suggested_edges(edges: DataFrame, most: int = 10, tasks: int | None = None) -> DataFrame:
    """``(id, suggested, common, rank)``: for each vertex up to ``most`` others that it does not
    link to yet and that most of its targets link to; ``common`` is how many do, and ties go to the
    smaller id. Repeated edges count once; self-loops and rows with a null end do not count.

    A vertex is ranked where its common targets are counted, so its candidates are not moved again."""
    links = edges.select("src", "dst").dropna().where(F.col("src") != F.col("dst")).distinct()
    links = stage(links, f"{new_work_dir(edges.sparkSession, 'suggested-edges')}/links")
    one = F.lit(1).cast("bigint")
    first = links.select(F.col("src").alias("row"), F.col("dst").alias("key"), one.alias("a"))
    second = links.select(F.col("src").alias("key"), F.col("dst").alias("column"), one.alias("b"))
    # Outweighs any number of common targets, so that what is linked already ends below zero.
    linked = links.select(F.col("src").alias("row"), F.col("dst").alias("column"), F.lit(-(2**62)).alias("value"))
    common = summed_products(first, second, tasks, plus=linked).where((F.col("value") > 0) & (F.col("row") != F.col("column")))
    best = Window.partitionBy("id").orderBy(F.desc("common"), "suggested")
    new = common.select(F.col("row").alias("id"), F.col("column").alias("suggested"), F.col("value").alias("common"))
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
