"""The library's jobs run over a folder of Parquet tables.

Each function takes a session and ``root``, a folder holding ``<table>.parquet`` files,
and returns the job's result as a DataFrame. Inputs:

* ``edge_list(src, dst)``: typed directed edges, nulls where a field did not parse;
* ``edge_feed(file_name, line_no, arrived_at, line)``: raw lines of landing edge files, and
  ``edge_feed_clean`` with the same columns: lines of files that were checked, all valid;
* ``adjacency_lines(file_name, line_no, line)``: raw adjacency-list text;
* ``cells_left``, ``cells_right(i, j, value)``: sparse matrices as coordinate cells;
* ``matrix_lines(operand, file_name, line_no, line)``: raw ``i,j,value`` text.

Jobs that write files or tables put them in a fresh folder under the session's shared
checkpoint folder (see :func:`edgewise.session.new_work_dir`) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators import communities as comm
from edgewise.operators import components as cc
from edgewise.operators import degrees as deg
from edgewise.operators import cohesion, graph, growth, matrix, ranking, reach, spectrum, strong_components, validation
from edgewise.operators.label_rounds import label_changes
from edgewise.plans import component_jobs, degree_jobs, matrix_jobs
from edgewise.plans.feed_batch import valid_feed_edges
from edgewise.session import cut_lineage, load_table, new_work_dir
from edgewise.sources import tables, text
from edgewise.sources.stage import stage


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "edge_list").select("src", "dst")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "edge_feed")


def _adjacency(spark: SparkSession, root: str) -> DataFrame:
    return text.parse_adjacency(load_table(spark, root, "adjacency_lines"))


def _adjacency_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.to_edges(_adjacency(spark, root))


def _cells(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name).select("i", "j", "value")


# ------------------------------------------------------------------ edge list


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree distribution of ``edge_list`` (null sources form one degree-0 group)."""
    return deg.degree_distribution(_edges(spark, root))


def in_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """In-degree distribution of ``edge_list`` (null targets form one degree-0 group)."""
    return deg.in_degree_distribution(_edges(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source vertex of ``edge_list``."""
    return deg.out_degrees(_edges(spark, root))


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Rows per target vertex of ``edge_list`` (null targets form one row of degree 0)."""
    return deg.in_degrees(_edges(spark, root))


def vertices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null ids of ``edge_list``."""
    return deg.vertices(_edges(spark, root))


def edge_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Null, self-loop, duplicate and distinct counts of ``edge_list``."""
    return deg.edge_quality_summary(_edges(spark, root))


def approx_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate out-degree quantiles of ``edge_list``, for sizing hub handling."""
    return deg.approx_degree_quantiles(_edges(spark, root))


def approx_vertex_count(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog counts of distinct vertices and sources of ``edge_list``."""
    return deg.approx_vertex_count(_edges(spark, root))


def two_hop_walks(spark: SparkSession, root: str) -> DataFrame:
    """Two-step walk counts between vertex pairs of ``edge_list``."""
    return graph.two_hop_walks(_edges(spark, root))


def edges_to_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency lists of ``edge_list``; also writes them as ``id,n1,...`` text lines."""
    adjacency = graph.edges_to_adjacency(_edges(spark, root))
    out = new_work_dir(spark, "edges_to_adjacency")
    text.adjacency_lines_to_text(adjacency).write.text(out)
    return text.read_adjacency(spark, out)


def write_counts(spark: SparkSession, root: str) -> DataFrame:
    """The out-degree distribution of ``edge_list`` written in the tab, comma and
    parenthesized styles, one folder each; returns ``(style, degree, line)`` read back."""
    histogram = cut_lineage(deg.degree_distribution(_edges(spark, root)))
    base = new_work_dir(spark, "write_counts")
    result = None
    for style in text.COUNT_STYLES:
        path = f"{base}/{style}"
        text.write_counts(histogram, path, style, "degree", "num_vertices")
        back = spark.read.text(path).select(
            F.lit(style).alias("style"),
            F.regexp_extract("value", r"^\(?([0-9]+)", 1).cast("bigint").alias("degree"),
            F.col("value").alias("line"),
        )
        result = back if result is None else result.unionByName(back)
    return result


def stage_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """``edge_list`` saved to a staging folder and read back from it."""
    return stage(_edges(spark, root), new_work_dir(spark, "stage"))


def overwrite_degree_table(spark: SparkSession, root: str) -> DataFrame:
    """Out-degrees of ``edge_list`` overwritten into a text table twice, then scanned."""
    name = "edgewise_out_degrees"
    tables.recreate_table(spark, name, degree_jobs.DEGREE_TABLE_COLUMNS, new_work_dir(spark, name))
    degrees = deg.out_degrees(_edges(spark, root)).select(F.col("id").alias("src"), "degree")
    tables.overwrite_table(degrees, name)
    return tables.overwrite_table(degrees, name)


def upsert_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Stored out-degrees of ``edge_list`` merged with the distinct valid lines of
    ``edge_feed``; the batch is merged twice to show the second merge changes nothing."""
    table = new_work_dir(spark, "out_degrees")
    degree_jobs.start_out_degrees(table, deg.out_degrees(_edges(spark, root)).where(F.col("id").isNotNull()))
    batch = valid_feed_edges(_feed(spark, root))
    degree_jobs.merge_out_degrees(table, batch, "feed")
    return degree_jobs.merge_out_degrees(table, batch, "feed-again")


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Neighbors and triangles of each vertex of ``edge_list``, taken as undirected."""
    return cohesion.triangle_counts(_edges(spark, root))


def suggested_edges(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten new targets for each vertex of ``edge_list``: those most of its targets link to."""
    return graph.suggested_edges(_edges(spark, root))


def core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """How deep each vertex of ``edge_list``, taken as undirected, sits in its dense core."""
    return cohesion.core_numbers(_edges(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of each vertex of ``edge_list`` with damping 0.85."""
    return ranking.pagerank(_edges(spark, root))


# ------------------------------------------------------------------ edge feed


def read_edges_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strictly parsed ``edge_feed_clean`` lines; fails naming a line when any is invalid."""
    return text.parse_edges(load_table(spark, root, "edge_feed_clean"), strict=True)


def read_edges_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Leniently parsed ``edge_feed`` lines: bad fields become null, every line stays."""
    return text.parse_edges(_feed(spark, root), strict=False)


def edge_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``edge_feed`` lines a strict read rejects, with the reason; written to a
    quarantine folder and returned from it."""
    rejected = text.edge_line_quarantine(_feed(spark, root)).select(
        "file_name", "line_no", "arrived_at", "line", "reason"
    )
    return stage(rejected, new_work_dir(spark, "quarantine"))


def load_edge_table(spark: SparkSession, root: str) -> DataFrame:
    """Recreate a text edge table, fill it from ``edge_feed`` lines leniently, scan it."""
    name = "edgewise_edges"
    tables.recreate_table(spark, name, degree_jobs.EDGE_TABLE_COLUMNS, new_work_dir(spark, name))
    return tables.load_table_from_lines(_feed(spark, root), name)


def degree_distribution_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Strict out-degree job over ``edge_feed_clean`` lines; fails if any line is invalid."""
    return degree_jobs.degree_distribution_job(
        load_table(spark, root, "edge_feed_clean").select("file_name", "line_no", "line"), new_work_dir(spark, "dd_strict"), strict=True
    )


def degree_distribution_lenient_job(spark: SparkSession, root: str) -> DataFrame:
    """Lenient out-degree job over ``edge_feed`` lines, written as ``degree,count``."""
    return degree_jobs.degree_distribution_job(_feed(spark, root).select("line"), new_work_dir(spark, "dd_lenient"), strict=False)


def degree_distribution_tables(spark: SparkSession, root: str) -> DataFrame:
    """Table-based out-degree job over ``edge_feed`` lines."""
    return degree_jobs.degree_distribution_tables(
        spark,
        _feed(spark, root).select("line"),
        "edgewise_dd_edges",
        "edgewise_dd_degrees",
        "edgewise_dd_histogram",
        location=new_work_dir(spark, "degree_tables"),
    )


def graph_growth(spark: SparkSession, root: str) -> DataFrame:
    """Edges, vertices and components of the graph in ``edge_feed`` after each day (UTC) on which
    valid lines arrived for the first time."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    return growth.graph_growth(valid_feed_edges(_feed(spark, root)).select("src", "dst", day.alias("day")))


# ------------------------------------------------------------------ adjacency


def read_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """``adjacency_lines`` parsed to ``(id, neighbors)``, one row per line."""
    return _adjacency(spark, root)


def to_edges(spark: SparkSession, root: str) -> DataFrame:
    """One directed edge per neighbor entry of ``adjacency_lines``."""
    return _adjacency_edges(spark, root)


def seed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each id with a line labeled with itself."""
    return graph.seed_labels(graph.declared_ids(_adjacency(spark, root)))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Seed labels sent along every edge of the adjacency graph."""
    adjacency = _adjacency(spark, root)
    return graph.messages(graph.to_edges(adjacency), graph.seed_labels(graph.declared_ids(adjacency)))


def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Seed labels plus all incoming messages."""
    adjacency = _adjacency(spark, root)
    return graph.label_candidates(graph.to_edges(adjacency), graph.seed_labels(graph.declared_ids(adjacency)))


def propagate_one_round(spark: SparkSession, root: str) -> DataFrame:
    """Labels after one round of propagation from the seed labels."""
    adjacency = _adjacency(spark, root)
    return graph.propagate_once(graph.to_edges(adjacency), graph.seed_labels(graph.declared_ids(adjacency)))


def triplets(spark: SparkSession, root: str) -> DataFrame:
    """Edges with the seed labels of both endpoints."""
    adjacency = _adjacency(spark, root)
    return graph.triplets(graph.to_edges(adjacency), graph.seed_labels(graph.declared_ids(adjacency)))


def improving_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges that can still lower their target's label after one round."""
    adjacency = _adjacency(spark, root)
    edges = graph.to_edges(adjacency)
    labels = graph.propagate_once(edges, graph.seed_labels(graph.declared_ids(adjacency)))
    return graph.improving_edges(edges, labels)


def with_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Five-round labels paired with each vertex's merged neighbor list."""
    adjacency = _adjacency(spark, root)
    labels, _ = cc.propagate_labels(graph.to_edges(adjacency), graph.declared_ids(adjacency), rounds=cc.JOB_ROUNDS)
    return graph.with_neighbors(labels, adjacency)


def symmetric_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct edges of the adjacency graph in both directions."""
    return graph.symmetric_edges(_adjacency_edges(spark, root))


def undeclared_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Neighbors that have no line of their own."""
    adjacency = _adjacency(spark, root)
    return validation.undeclared_neighbors(graph.to_edges(adjacency), adjacency)


def repeated_adjacency_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ids with more than one adjacency line."""
    return validation.repeated_adjacency_lines(_adjacency(spark, root))


def one_way_edges(spark: SparkSession, root: str) -> DataFrame:
    """Listed edges whose reverse is not listed."""
    adjacency = _adjacency(spark, root)
    return validation.one_way_edges(graph.to_edges(adjacency), adjacency)


def adjacency_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree distribution of the adjacency graph."""
    return deg.degree_histogram(deg.adjacency_out_degrees(_adjacency(spark, root)))


def components_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Five-round labels seeded from the ids that have a line."""
    adjacency = _adjacency(spark, root)
    labels, _ = cc.propagate_labels(graph.to_edges(adjacency), graph.declared_ids(adjacency), rounds=cc.JOB_ROUNDS)
    return labels


def components_edges(spark: SparkSession, root: str) -> DataFrame:
    """Five-round labels seeded from every edge endpoint."""
    edges = _adjacency_edges(spark, root)
    labels, _ = cc.propagate_labels(edges, deg.vertices(edges), rounds=cc.JOB_ROUNDS)
    return labels


def components_converged(spark: SparkSession, root: str) -> DataFrame:
    """Labels at convergence, seeded from the ids that have a line; every round is kept
    in durable storage so a stopped run can resume."""
    adjacency = _adjacency(spark, root)
    return cc.propagate_to_convergence(
        graph.to_edges(adjacency), graph.declared_ids(adjacency), state_dir=new_work_dir(spark, "cc_converged")
    )


def components_converged_edges(spark: SparkSession, root: str) -> DataFrame:
    """Labels at convergence, seeded from every edge endpoint."""
    edges = _adjacency_edges(spark, root)
    return cc.propagate_to_convergence(edges, deg.vertices(edges), state_dir=new_work_dir(spark, "cc_converged_edges"))


def component_sizes_converged(spark: SparkSession, root: str) -> DataFrame:
    """Vertices per label once propagation from the ids that have a line has converged:
    the sizes the five-round job would report if it ran until nothing changed."""
    return cc.component_sizes(components_converged(spark, root))


def label_changes_per_round(spark: SparkSession, root: str) -> DataFrame:
    """Per round until convergence: vertices whose label changed or appeared, and
    vertices labeled after the round."""
    adjacency = _adjacency(spark, root)
    stats = label_changes(graph.to_edges(adjacency), graph.declared_ids(adjacency))
    rows = [(s.round, s.changed, s.labeled) for s in stats]
    return spark.createDataFrame(rows, "round INT, changed BIGINT, labeled BIGINT")


def components_undirected(spark: SparkSession, root: str) -> DataFrame:
    """True connected components of the adjacency graph taken as undirected."""
    adjacency = _adjacency(spark, root)
    edges = graph.to_edges(adjacency)
    ids = graph.declared_ids(adjacency).unionByName(edges.select(F.col("dst").alias("id")))
    return cc.connected_components(edges, ids, state_dir=new_work_dir(spark, "cc_undirected"))


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Vertices of the adjacency graph that reach each other along directed edges."""
    adjacency = _adjacency(spark, root)
    return strong_components.strongly_connected_components(graph.to_edges(adjacency), adjacency)


def communities(spark: SparkSession, root: str) -> DataFrame:
    """Tightly knit communities of the adjacency graph taken as undirected."""
    adjacency = _adjacency(spark, root)
    return comm.communities(graph.to_edges(adjacency), adjacency)


def component_sizes_undirected(spark: SparkSession, root: str) -> DataFrame:
    """Size of every undirected connected component."""
    return cc.component_sizes(components_undirected(spark, root))


def component_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of five-round components of each size."""
    return cc.size_distribution(cc.component_sizes(components_adjacency(spark, root)))


def components_adjacency_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole five-round components job over ``adjacency_lines``, resumable per round."""
    base = new_work_dir(spark, "components_job")
    return component_jobs.components_adjacency_job(
        load_table(spark, root, "adjacency_lines"), f"{base}/sizes", state_dir=f"{base}/rounds"
    )


def components_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole five-round components job, graph form, sizes in label order."""
    return component_jobs.components_edges_job(load_table(spark, root, "adjacency_lines"), new_work_dir(spark, "components_edges_job"))


# The vertex whose reach is measured: the busiest one of the graph.
START_VERTEX = 9007199254740993


def hop_distances(spark: SparkSession, root: str, start: int = START_VERTEX) -> DataFrame:
    """Hops from ``start`` to every vertex it can reach in the adjacency graph."""
    adjacency = _adjacency(spark, root)
    return reach.hop_distances(graph.to_edges(adjacency), start, adjacency)


def neighborhood_sizes(spark: SparkSession, root: str) -> DataFrame:
    """About how many vertices each one reaches within one to five hops."""
    adjacency = _adjacency(spark, root)
    return reach.neighborhood_sizes(graph.to_edges(adjacency), adjacency)


# --------------------------------------------------------------------- matrix


def read_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``matrix_lines`` parsed to ``(operand, i, j, value)``."""
    return text.parse_matrix(load_table(spark, root, "matrix_lines"), keep=("operand",))


def partial_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product of a ``cells_left`` entry (i, k) with a ``cells_right`` entry (k, j)."""
    return matrix.partial_products(_cells(spark, root, "cells_left"), _cells(spark, root, "cells_right"))


def matrix_multiply(spark: SparkSession, root: str) -> DataFrame:
    """``cells_left . cells_right``."""
    return matrix.multiply(_cells(spark, root, "cells_left"), _cells(spark, root, "cells_right"))


def sum_duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    """``cells_left`` with repeated cells added up."""
    return matrix.sum_cells(_cells(spark, root, "cells_left"))


def matrix_square(spark: SparkSession, root: str) -> DataFrame:
    """``cells_left . cells_left``."""
    a = _cells(spark, root, "cells_left")
    return matrix.multiply(a, a)


def column_similarities(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every two columns of ``cells_left`` that share a row."""
    return matrix.column_similarities(_cells(spark, root, "cells_left"))


def singular_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest singular values of ``cells_left`` and the share that each explains."""
    return spectrum.singular_values(_cells(spark, root, "cells_left"))


def matrix_power(spark: SparkSession, root: str) -> DataFrame:
    """``cells_left`` cubed."""
    return matrix.power(_cells(spark, root, "cells_left"), 3)


def write_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The product ``cells_left . cells_right`` written as ``i j<TAB>v`` and
    ``((i,j),v)`` text, one folder per style; returns ``(style, i, j, line)`` read back."""
    product = cut_lineage(matrix.multiply(_cells(spark, root, "cells_left"), _cells(spark, root, "cells_right")))
    base = new_work_dir(spark, "write_matrix")
    result = None
    for style, pattern in (("space_tab", r"^(-?[0-9]+) (-?[0-9]+)\t"), ("tuple", r"^\(\((-?[0-9]+),(-?[0-9]+)\),")):
        path = f"{base}/{style}"
        text.write_matrix(product, path, style)
        back = spark.read.text(path).select(
            F.lit(style).alias("style"),
            F.regexp_extract("value", pattern, 1).cast("bigint").alias("i"),
            F.regexp_extract("value", pattern, 2).cast("bigint").alias("j"),
            F.col("value").alias("line"),
        )
        result = back if result is None else result.unionByName(back)
    return result


def matrix_multiply_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole product job over ``matrix_lines``, written as ``((i,j),value)`` lines."""
    return matrix_jobs.matrix_multiply_job(load_table(spark, root, "matrix_lines"), new_work_dir(spark, "matrix_job"))


def matrix_multiply_staged_job(spark: SparkSession, root: str) -> DataFrame:
    """Two-stage product job over ``matrix_lines`` with a text staging folder."""
    base = new_work_dir(spark, "matrix_staged_job")
    return matrix_jobs.matrix_multiply_staged_job(load_table(spark, root, "matrix_lines"), f"{base}/partial", f"{base}/product")
