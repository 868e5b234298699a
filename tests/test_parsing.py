"""Field validation of the text readers."""

import pytest

from edgewise.operators import degrees as deg
from edgewise.sources import text
from tests.conftest import lines_df


def test_edge_fields(spark):
    # Made-up lines covering the accepted and rejected field forms.
    lines = [
        " 7 , 8 ",
        "\t+7,-8\r",
        "7,8,extra,fields",
        "7,8,",
        "9223372036854775807,-9223372036854775808",
        "9223372036854775808,1",
        "1.0,2",
        "0x1F,2",
        "１２３,2",
        "1;2",
        "1",
        "",
        "   ",
        "- 5,2",
        "1e3,2",
        ",2",
        "n/a,2",
        '"1","2"',
    ]
    got = [(r.src, r.dst) for r in text.parse_edges(lines_df(spark, lines), strict=False).orderBy("line_no").collect()]
    assert got[:5] == [(7, 8), (7, -8), (7, 8), (7, 8), (9223372036854775807, -9223372036854775808)]
    assert got[5:] == [(None, 1), (None, 2), (None, 2), (None, 2), (None, None), (1, None), (None, None),
                       (None, None), (None, 2), (None, 2), (None, 2), (None, 2), (None, None)]
    quarantine = text.edge_line_quarantine(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [r.reason for r in quarantine] == [
        "bad_src", "bad_src", "bad_src", "bad_src", "missing_field", "missing_field", "missing_field",
        "missing_field", "bad_src", "bad_src", "bad_src", "bad_src", "bad_src",
    ]


def test_strict_check_survives_column_pruning(spark):
    lines = lines_df(spark, ["1,2", "1,x"])
    with pytest.raises(Exception, match="bad_dst"):
        text.parse_edges(lines).select("src").collect()
    with pytest.raises(Exception, match="bad_dst"):
        deg.out_degrees(text.parse_edges(lines)).count()


def test_adjacency_lines(spark):
    lines = [" 5 , 6,7 ", "8,", "9", "1,2,2,1", "3,4,,"]
    got = [(r.id, r.neighbors) for r in text.parse_adjacency(lines_df(spark, lines)).collect()]
    assert got == [(5, [6, 7]), (8, []), (9, []), (1, [2, 2, 1]), (3, [4])]
    with pytest.raises(Exception, match="invalid adjacency line"):
        text.parse_adjacency(lines_df(spark, ["1,x"])).select("id").collect()
    with pytest.raises(Exception, match="invalid adjacency line"):
        text.parse_adjacency(lines_df(spark, ["1,,2"])).count()


def test_matrix_lines(spark):
    lines = [" 1 , 2 , 3.5 ", "1,2,+3.0", "1,2,-0.0", "1,2,1.600000e+01", "1,2,1.9E+01,checked", "1,2,7,"]
    got = [(r.i, r.j, r.value) for r in text.parse_matrix(lines_df(spark, lines)).collect()]
    assert got == [(1, 2, 3.5), (1, 2, 3.0), (1, 2, -0.0), (1, 2, 16.0), (1, 2, 19.0), (1, 2, 7.0)]
    assert str(got[2][2]) == "-0.0"
    for bad in ["1,2", "1,2,x", "1,2,1d", "1,2,NaN"]:
        with pytest.raises(Exception, match="invalid matrix line"):
            text.parse_matrix(lines_df(spark, [bad])).count()


def test_matrix_whitespace_lines(spark):
    got = text.parse_matrix_whitespace(lines_df(spark, ["1 2\t3.5", "  4   5 \t -0.0 ", "6 7\t1.0E7"])).collect()
    assert [(r.i, r.j, r.value) for r in got] == [(1, 2, 3.5), (4, 5, -0.0), (6, 7, 1.0e7)]
    with pytest.raises(Exception, match="invalid matrix line"):
        text.parse_matrix_whitespace(lines_df(spark, ["1 2"])).count()
