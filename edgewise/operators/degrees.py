"""Degree counts and their distributions, plus sketches and quality counts of edge lists.

Every count here is a row count: repeated edges and self-loops count each time. Counting
``src`` rather than ``*`` makes all rows with a null source one group of degree 0, the
way a lenient text load reports unparsable sources. Aggregations run partially on the
map side, so a hub vertex costs one partial count per partition, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities reported by approx_degree_quantiles.
DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def out_degrees(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(id, degree)``: rows per source vertex; all null-source rows form one row with
    id null and degree 0. Vertices that are only targets are absent."""
    return edges.groupBy(F.col(src).alias("id")).agg(F.count(src).alias("degree"))


def in_degrees(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """``(id, degree)``: rows per target vertex, null targets forming a degree-0 row."""
    return out_degrees(edges, src=dst)


def degree_histogram(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """``(degree, num_vertices)``: how many rows of ``degrees`` have each exact degree.
    No bins and no rows for absent degrees."""
    return degrees.groupBy(F.col(degree).alias("degree")).agg(F.count(F.lit(1)).alias("num_vertices"))


def degree_distribution(edges: DataFrame, src: str = "src") -> DataFrame:
    """Out-degree distribution ``(degree, num_vertices)`` of an edge list."""
    return degree_histogram(out_degrees(edges, src))


def in_degree_distribution(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """In-degree distribution ``(degree, num_vertices)`` of an edge list."""
    return degree_histogram(in_degrees(edges, dst))


def adjacency_out_degrees(adjacency: DataFrame) -> DataFrame:
    """``(id, degree)`` of adjacency lists: neighbor entries over all of a vertex's lines,
    repeats included; vertices with no entry are absent. Sums list sizes per line, so
    the lists are never exploded."""
    per_id = adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))
    return per_id.where(F.col("degree") > 0)


def approx_degree_quantiles(
    edges: DataFrame,
    probabilities: tuple[float, ...] = DEFAULT_QUANTILES,
    accuracy: int = 10_000,
    src: str = "src",
) -> DataFrame:
    """``(quantile, degree)``: approximate out-degree quantiles over non-null sources.

    A mergeable quantile sketch (Greenwald-Khanna, as in ``percentile_approx``) is built
    per partition, so no sort of the degrees is needed; the rank error is at most
    ``n / accuracy``. The 1.0 quantile is the exact maximum."""
    degrees = out_degrees(edges, src).where(F.col("id").isNotNull())
    probs = [float(p) for p in probabilities]
    summary = degrees.agg(
        F.percentile_approx("degree", probs, accuracy).alias("__q"),
        F.max("degree").alias("__max"),
    )
    rows = summary.select(
        F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("__q").alias("degree")).alias("__z"),
        "__max",
    ).select(F.explode("__z").alias("__e"), "__max")
    q = F.col("__e.quantile")
    return rows.select(
        q.alias("quantile"),
        F.when(q >= F.lit(1.0), F.col("__max")).otherwise(F.col("__e.degree")).cast("bigint").alias("degree"),
    )


def approx_vertex_count(edges: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row ``(vertices, sources)``: HyperLogLog estimates of the distinct non-null ids
    occurring as source or target, and of the distinct sources. ``lg_config_k=16`` gives
    a relative standard error near 0.4%. One pass; the source and target sketches are
    merged instead of exploding the edges."""
    sketches = edges.agg(
        F.hll_sketch_agg("src", lg_config_k).alias("__s"),
        F.hll_sketch_agg("dst", lg_config_k).alias("__d"),
    )
    return sketches.select(
        F.hll_sketch_estimate(F.hll_union("__s", "__d", True)).cast("bigint").alias("vertices"),
        F.hll_sketch_estimate("__s").cast("bigint").alias("sources"),
    )


def edge_quality_summary(edges: DataFrame) -> DataFrame:
    """One row of data-quality counts: ``rows``, ``null_src``, ``null_dst``,
    ``self_loops``, ``duplicate_rows`` (rows minus distinct pairs, nulls equal),
    ``sources`` and ``targets`` (distinct non-null ids).

    Edges are first collapsed to distinct pairs with their multiplicity, so the later
    distinct counts work on pairs instead of raw rows."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    summary = pairs.agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("src").isNull(), n).otherwise(0)).alias("null_src"),
        F.sum(F.when(F.col("dst").isNull(), n).otherwise(0)).alias("null_dst"),
        F.sum(F.when(F.col("src") == F.col("dst"), n).otherwise(0)).alias("self_loops"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("src").alias("sources"),
        F.count_distinct("dst").alias("targets"),
    )
    return summary.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_src"), F.lit(0)).cast("bigint").alias("null_src"),
        F.coalesce(F.col("null_dst"), F.lit(0)).cast("bigint").alias("null_dst"),
        F.coalesce(F.col("self_loops"), F.lit(0)).cast("bigint").alias("self_loops"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("pairs")).cast("bigint").alias("duplicate_rows"),
        F.col("sources").cast("bigint").alias("sources"),
        F.col("targets").cast("bigint").alias("targets"),
    )


def vertices(edges: DataFrame) -> DataFrame:
    """``(id)``: distinct non-null ids occurring as source or target."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()
