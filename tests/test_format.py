"""Exact text of output lines."""

import random
from decimal import Decimal
from edgewise.sources import text


def jvm_layout_shortest(v: float) -> str:
    """Expected rendering: Python's shortest round-trip digits in the JVM layout."""
    if v == 0.0:
        return "-0.0" if str(v).startswith("-") else "0.0"
    d = Decimal(repr(v))
    sign, digits, exp = d.as_tuple()
    digits_s = "".join(map(str, digits)).rstrip("0") or "0"
    point = len("".join(map(str, digits))) + exp - 1
    prefix = "-" if sign else ""
    if 1e-3 <= abs(v) < 1e7:
        plain = format(abs(d), "f")
        whole, _, frac = plain.partition(".")
        return f"{prefix}{whole}.{frac.rstrip('0') or '0'}"
    return f"{prefix}{digits_s[0]}.{digits_s[1:] or '0'}E{point}"


def test_count_line_styles_sorted(spark, scratch):
    df = spark.createDataFrame([(10, 1), (2, 5), (1, 7)], "degree bigint, num_vertices bigint")
    for style, expected in [
        ("tab", ["1\t7", "2\t5", "10\t1"]),
        ("comma", ["1,7", "2,5", "10,1"]),
        ("paren", ["(1,7)", "(2,5)", "(10,1)"]),
    ]:
        path = f"{scratch}/{style}"
        text.write_counts(df, path, style, "degree", "num_vertices")
        assert [r.value for r in spark.read.text(path).collect()] == expected


def test_matrix_lines_row_major(spark, scratch):
    df = spark.createDataFrame([(10, 0, 1.0e7), (2, 1, 0.5), (2, 0, -1.5e-4), (0, 0, 19.0)], "i bigint, j bigint, value double")
    path = f"{scratch}/m"
    text.write_matrix(df, path, "space_tab")
    assert [r.value for r in spark.read.text(path).collect()] == ["0 0\t19.0", "2 0\t-1.5E-4", "2 1\t0.5", "10 0\t1.0E7"]
    path = f"{scratch}/t"
    text.write_matrix(df, path, "tuple")
    assert [r.value for r in spark.read.text(path).collect()] == [
        "((0,0),19.0)", "((2,0),-1.5E-4)", "((2,1),0.5)", "((10,0),1.0E7)"
    ]


def test_adjacency_text_round_trip(spark):
    df = spark.createDataFrame([(1, [2, 3, 2]), (4, [])], "id bigint, neighbors array<bigint>")
    lines = [r.line for r in text.adjacency_lines_to_text(df).collect()]
    assert lines == ["1,2,3,2", "4"]


def test_write_matrix_query_text(spark, data_dir):
    from edgewise.plans import table_queries

    root = f"{data_dir}/sf0.001"
    product = {(r.i, r.j): r.value for r in table_queries.matrix_multiply(spark, root).collect()}
    rows = table_queries.write_matrix(spark, root).collect()
    for style in ("space_tab", "tuple"):
        lines = [r for r in rows if r.style == style]
        assert sorted((r.i, r.j) for r in lines) == sorted(product)
        for r in lines:
            text_value = r.line.split("\t")[1] if style == "space_tab" else r.line.rsplit(",", 1)[1][:-1]
            assert abs(float(text_value) - product[(r.i, r.j)]) <= 1e-9 * max(1.0, abs(product[(r.i, r.j)]))
            assert text_value == jvm_layout_shortest(float(text_value))
