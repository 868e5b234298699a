"""Sparse products against dense NumPy products and a per-cell error bound."""

import random

import duckdb
import numpy as np
import pytest
from edgewise.plans import table_queries


def random_cells(rng, n, size, hot=None):
    cells = [(rng.randrange(size), rng.randrange(size), float(rng.randint(-20, 20))) for _ in range(n)]
    if hot is not None:
        cells += [(rng.randrange(size), hot, float(rng.randint(-20, 20))) for _ in range(n // 2)]
    cells += cells[:5]
    return cells


def dense(cells, size):
    m = np.zeros((size, size))
    for i, j, v in cells:
        m[i, j] += v
    return m


def test_matrix_power_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r.i, r.j): r.value for r in table_queries.matrix_power(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW a AS SELECT * FROM read_parquet('{root}/cells_left.parquet')")
    rows = con.execute(
        """SELECT x.i, z.j, sum(x.value * y.value * z.value), sum(abs(x.value * y.value * z.value))
           FROM a x JOIN a y ON x.j = y.i JOIN a z ON y.j = z.i GROUP BY x.i, z.j"""
    ).fetchall()
    assert len(got) == len(rows)
    for i, j, exact, bound in rows:
        assert abs(got[(i, j)] - exact) <= 1e-9 * bound + 1e-300
