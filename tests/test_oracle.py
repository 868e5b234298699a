"""Every query with oracle SQL agrees with DuckDB over the same tables."""

import os

import pytest

from edgewise.plans import table_queries
from tests.compare import SQL_DIR, diff, oracle_rows

# Queries whose input is built from the tables before the library runs; tested elsewhere.
BUILT_INPUT = {"edge_feed_ingest", "degree_distribution_streaming", "read_matrix_whitespace"}
# Chain products of values up to 1e9 cancel; checked against a per-cell bound instead.
BOUNDED = {"matrix_power"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BUILT_INPUT | BOUNDED)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = [tuple(r) for r in getattr(table_queries, name)(spark, root).collect()]
    assert diff(got, oracle_rows(root, name)) is None
