"""How far vertices reach along directed edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.degrees import vertices
from edgewise.operators.rounds import SpreadEdges
from edgewise.session import new_work_dir, write_once
from edgewise.sources.stage import stage


def _links_and_vertices(edges: DataFrame, vertex_ids: DataFrame | None, folder: str) -> DataFrame:
    """Distinct edges between different vertices, and one edge from each vertex to itself."""
    ids = vertices(edges) if vertex_ids is None else vertices(edges).unionByName(vertex_ids.select("id").dropna()).distinct()
    links = edges.select("src", "dst").dropna().where(F.col("src") != F.col("dst")).distinct()
    return stage(links.unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"))), folder)


def hop_distances(edges: DataFrame, start: int, vertex_ids: DataFrame | None = None, hops_per_job: int = 8) -> DataFrame:
    """``(id, hops)``: edges on the shortest directed path from ``start`` to each vertex that one
    leads to, however long; ``start`` itself has 0. No rows if neither ``edges`` nor
    ``vertex_ids(id)`` know it.

    Breadth-first search: each job goes ``hops_per_job`` levels on from the last one and adds one small
    table with what it reached. Vertices reached by earlier jobs are left out, so none is searched
    twice by different jobs. Within a job the edge of each vertex to itself keeps what is known."""
    spark = edges.sparkSession
    folder = new_work_dir(spark, "hops")
    links = _links_and_vertices(edges, vertex_ids, f"{folder}/links")
    level = links.where((F.col("src") == start) & (F.col("dst") == start))
    level = level.select(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("hops"))
    write_once(level, f"{folder}/reached/hops_before=0")
    done = 0
    with SpreadEdges(links.withColumn("step", (F.col("src") != F.col("dst")).cast("bigint"))) as spread:
        while True:
            reached = spark.read.parquet(f"{folder}/reached").select("id", "hops")
            level = reached.where(F.col("hops") == done)
            for _ in range(hops_per_job):
                onward = spread.send(level).groupBy(F.col("dst").alias("id"))
                onward = onward.agg(F.min(F.col("hops") + F.col("step")).alias("hops"))
                level = onward.join(reached.select("id"), "id", "left_anti")
            found = spark.read.parquet(write_once(level, f"{folder}/reached/hops_before={done + 1}"))
            if found.where(F.col("hops") == done + hops_per_job).isEmpty():
                return spark.read.parquet(f"{folder}/reached").select("id", "hops")
            done += hops_per_job


def neighborhood_sizes(edges: DataFrame, vertex_ids: DataFrame | None = None, hops: int = 5, lg_config_k: int = 12) -> DataFrame:
    """``(id, hops, reached)`` for each vertex and each number of hops from 1 to ``hops``: about how
    many vertices directed paths of at most so many edges lead to, the vertex itself included.

    Each vertex keeps a HyperLogLog sketch of what it reaches. In every round it merges the sketches
    of its out-neighbors into its own, partially before they are shuffled. ``lg_config_k=12`` gives
    a standard error of 1.6% with at most 4 KB for a vertex; small sets are counted nearly exactly."""
    spark = edges.sparkSession
    folder = new_work_dir(spark, "neighborhoods")
    links = _links_and_vertices(edges, vertex_ids, f"{folder}/links")
    first = links.groupBy(F.col("src").alias("id")).agg(F.hll_sketch_agg("dst", lg_config_k).alias("sketch"))
    rounds = [stage(first, f"{folder}/hops=1")]
    with SpreadEdges(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) as spread:
        for n in range(2, hops + 1):
            merged = spread.send(rounds[-1]).groupBy(F.col("dst").alias("id")).agg(F.hll_union_agg("sketch").alias("sketch"))
            rounds.append(stage(merged, f"{folder}/hops={n}"))
    sizes = [
        r.select("id", F.lit(n).alias("hops"), F.hll_sketch_estimate("sketch").cast("bigint").alias("reached"))
        for n, r in enumerate(rounds, 1)
    ]
    return reduce(DataFrame.unionByName, sizes)
