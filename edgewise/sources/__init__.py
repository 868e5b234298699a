"""Readers and writers: edge, adjacency and matrix text; staged intermediates; text tables."""

from edgewise.sources.text import (
    adjacency_lines_to_text,
    count_lines,
    edge_line_quarantine,
    matrix_lines,
    parse_adjacency,
    parse_edges,
    parse_matrix,
    parse_matrix_whitespace,
    read_adjacency,
    read_edges,
    read_matrix,
    read_matrix_whitespace,
    write_counts,
    write_matrix,
)
from edgewise.sources.stage import stage
from edgewise.sources.tables import load_table_from_lines, overwrite_table, recreate_table

__all__ = [
    "adjacency_lines_to_text",
    "count_lines",
    "edge_line_quarantine",
    "load_table_from_lines",
    "matrix_lines",
    "overwrite_table",
    "parse_adjacency",
    "parse_edges",
    "parse_matrix",
    "parse_matrix_whitespace",
    "read_adjacency",
    "read_edges",
    "read_matrix",
    "read_matrix_whitespace",
    "recreate_table",
    "stage",
    "write_counts",
    "write_matrix",
]
