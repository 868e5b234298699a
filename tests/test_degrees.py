"""Degree counts, sketches and quality counts."""

import duckdb

from edgewise.operators import degrees as deg
from edgewise.plans import table_queries


def test_degree_law(spark, data_dir):
    edges = spark.read.parquet(f"{data_dir}/sf0.01/edge_list.parquet")
    total = sum(r.degree * r.num_vertices for r in deg.degree_distribution(edges).collect())
    assert total == edges.where("src IS NOT NULL").count()


def test_approx_quantiles_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    degrees = sorted(
        r[0] for r in duckdb.sql(
            f"SELECT count(*) FROM read_parquet('{root}/edge_list.parquet') WHERE src IS NOT NULL GROUP BY src"
        ).fetchall()
    )
    n = len(degrees)
    got = {r.quantile: r.degree for r in table_queries.approx_degree_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == degrees[-1]
    for p, d in got.items():
        assert d in degrees
        lo = sum(1 for x in degrees if x < d)
        hi = sum(1 for x in degrees if x <= d)
        assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1


def test_approx_vertex_count_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact_vertices, exact_sources = duckdb.sql(
        f"""SELECT (SELECT count(*) FROM (SELECT src FROM read_parquet('{root}/edge_list.parquet') WHERE src IS NOT NULL
                    UNION SELECT dst FROM read_parquet('{root}/edge_list.parquet') WHERE dst IS NOT NULL)),
                   (SELECT count(DISTINCT src) FROM read_parquet('{root}/edge_list.parquet'))"""
    ).fetchall()[0]
    (row,) = table_queries.approx_vertex_count(spark, root).collect()
    assert abs(row.vertices - exact_vertices) <= 0.02 * exact_vertices
    assert abs(row.sources - exact_sources) <= 0.02 * exact_sources


def test_quality_summary_small(spark):
    edges = spark.createDataFrame(
        [(1, 2), (1, 2), (None, 2), (None, 2), (3, None), (3, 3), (None, None)], "src bigint, dst bigint"
    )
    (r,) = deg.edge_quality_summary(edges).collect()
    assert r.asDict() == dict(rows=7, null_src=3, null_dst=2, self_loops=1, duplicate_rows=2, sources=2, targets=2)
