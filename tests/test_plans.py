"""Physical plans: pruning, pushdown, no Python evaluation and no cartesian products."""

import pytest

from edgewise.plans import table_queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["degree_distribution", "edge_quality_summary", "read_edges_lenient", "matrix_multiply", "one_way_edges", "two_hop_walks"],
)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = plan_text(getattr(table_queries, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_degree_scan_reads_one_column(spark, data_dir):
    df = table_queries.degree_distribution(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "ReadSchema: struct<src:bigint>" in plan


def test_adjacency_scan_reads_only_lines_and_their_location(spark, data_dir):
    plan = plan_text(table_queries.to_edges(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = table_queries.read_matrix(spark, f"{data_dir}/sf0.001").where("operand = 'left'")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(operand), EqualTo(operand,left)]" in plan
