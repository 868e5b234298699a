"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "edgewise" / "plans" / "sql"
TABLES = ("edge_list", "edge_feed", "edge_feed_clean", "adjacency_lines", "cells_left", "cells_right", "matrix_lines")


def oracle_rows(root: str, name: str) -> list[tuple]:
    """Rows of ``<name>.sql`` run by DuckDB with the tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row: tuple) -> tuple:
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    approx = tuple(f"{v:.8e}" if isinstance(v, float) else "" for v in row)
    return exact + approx


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b)) + abs_tol
    return a == b


def diff(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when the two bags of rows agree (floats within ``rel`` relative plus
    ``abs_tol`` absolute error, which covers cancellation in sums), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return f"row {x} differs from expected {y}"
    return None
