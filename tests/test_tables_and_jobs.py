"""Catalog tables, staging, and whole jobs with their output files."""

import os

import pytest

from edgewise.operators import components as cc
from edgewise.operators import graph
from edgewise.plans import component_jobs, degree_jobs, matrix_jobs, table_queries
from edgewise.sources import stage, tables, text
from tests.conftest import lines_df

# Made-up edge lines with one bad field.
LINES = ["1,2", "1,3", "1,3", "2,x", "", "3,1"]


def test_degree_tables_job_rerun(spark, scratch):
    lines = lines_df(spark, LINES)
    names = ("t_edges", "t_degrees", "t_histogram")
    def bag(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    first = bag(degree_jobs.degree_distribution_tables(spark, lines, *names))
    tables_first = {n: bag(spark.table(n)) for n in names}
    second = bag(degree_jobs.degree_distribution_tables(spark, lines, *names))
    assert first == second == [(0, 1), (1, 2), (3, 1)]
    assert {n: bag(spark.table(n)) for n in names} == tables_first
    assert len(tables_first["t_edges"]) == len(LINES)


def test_overwrite_replaces_rows(spark, scratch):
    tables.recreate_table(spark, "t_pairs", [("a", "BIGINT"), ("b", "BIGINT")], f"{scratch}/pairs")
    df = spark.createDataFrame([(1, 2), (None, 0)], "x bigint, y bigint")
    tables.overwrite_table(df, "t_pairs")
    assert sorted((tuple(r) for r in tables.overwrite_table(df, "t_pairs").collect()), key=str) == [(1, 2), (None, 0)]
    with pytest.raises(ValueError):
        tables.recreate_table(spark, "bad name", [("a", "BIGINT")])


def test_stage_round_trip_keeps_nulls_repeats_and_big_ids(spark, scratch):
    rows = [(2**53 + 1, None), (2**53 + 1, None), (None, -(2**63))]
    df = spark.createDataFrame(rows, "src bigint, dst bigint")
    back = stage(df, f"{scratch}/stage")
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        stage(df, f"{scratch}/stage")


def test_strict_job_writes_nothing_on_bad_line(spark, scratch):
    out = f"{scratch}/strict"
    with pytest.raises(Exception, match="invalid edge line"):
        degree_jobs.degree_distribution_job(lines_df(spark, LINES), out, strict=True)
    written = [f for f in os.listdir(out) if f.startswith("part-")] if os.path.exists(out) else []
    assert written == []
    good = degree_jobs.degree_distribution_job(lines_df(spark, ["1,2", "1,3", "3,1"]), f"{scratch}/ok", strict=True)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 1), (2, 1)]
    assert [r.value for r in spark.read.text(f"{scratch}/ok").collect()] == ["1\t1", "2\t1"]
    with pytest.raises(Exception):
        degree_jobs.degree_distribution_job(lines_df(spark, ["1,2"]), f"{scratch}/ok", strict=True)


def test_lenient_job_text(spark, scratch):
    degree_jobs.degree_distribution_job(lines_df(spark, LINES), f"{scratch}/lenient", strict=False)
    assert [r.value for r in spark.read.text(f"{scratch}/lenient").collect()] == ["0,1", "1,2", "3,1"]


def test_components_job_resumes(spark, scratch):
    lines = lines_df(spark, ["0,1", "1,0,2", "2,1,3", "3,2,4", "4,3,5", "5,4,6", "6,5,7", "7,6"])
    state = f"{scratch}/rounds"
    adjacency = text.parse_adjacency(lines)
    cc.propagate_labels(graph.to_edges(adjacency), graph.declared_ids(adjacency), rounds=3, state_dir=state)
    sizes = component_jobs.components_adjacency_job(lines, f"{scratch}/sizes", state)
    assert sorted(tuple(r) for r in sizes.collect()) == [(0, 6), (1, 1), (2, 1)]
    assert [r.value for r in spark.read.text(f"{scratch}/sizes").collect()] == ["0\t6", "1\t1", "2\t1"]


def test_components_edges_job_order(spark, scratch):
    lines = lines_df(spark, ["5,1", "3,4", "4,3"])
    component_jobs.components_edges_job(lines, f"{scratch}/out")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["1,1", "3,2", "5,1"]


def test_staged_product_resumes_from_stage_one(spark, scratch):
    lines = spark.createDataFrame(
        [("left", "l", 1, "0,0,1"), ("left", "l", 2, "0,1,2"), ("right", "r", 1, "0,0,5"), ("right", "r", 2, "1,0,7")],
        "operand string, file_name string, line_no bigint, line string",
    )
    staged, out = f"{scratch}/partial", f"{scratch}/product"
    got = matrix_jobs.matrix_multiply_staged_job(lines, staged, out).collect()
    assert [(r.i, r.j, r.value) for r in got] == [(0, 0, 19.0)]
    assert sorted(r.value for r in spark.read.text(f"{staged}/attempt=*").collect()) == ["0 0\t14.0", "0 0\t5.0"]
    assert [r.value for r in spark.read.text(out).collect()] == ["0 0\t19.0"]
    again = matrix_jobs.matrix_multiply_staged_job(lines.limit(0), staged, f"{scratch}/product2").collect()
    assert [(r.i, r.j, r.value) for r in again] == [(0, 0, 19.0)]
    job = matrix_jobs.matrix_multiply_job(lines, f"{scratch}/tuple")
    assert [(r.i, r.j, r.value) for r in job.collect()] == [(0, 0, 19.0)]
    assert [r.value for r in spark.read.text(f"{scratch}/tuple").collect()] == ["((0,0),19.0)"]


def test_query_layer_writes_under_checkpoint_folder(spark, data_dir):
    out = table_queries.write_counts(spark, f"{data_dir}/sf0.001")
    assert {r.style for r in out.collect()} == {"tab", "comma", "paren"}
