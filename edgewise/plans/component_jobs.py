"""Connected-component jobs over adjacency text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import JOB_ROUNDS, component_sizes, propagate_labels
from edgewise.operators.degrees import vertices
from edgewise.operators.graph import declared_ids, to_edges
from edgewise.sources.text import parse_adjacency, write_counts


def components_adjacency_job(lines: DataFrame, output_path: str, state_dir: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Five rounds of minimum-label propagation seeded from the ids that have a line;
    writes ``component<TAB>size`` lines and returns the sizes read back.

    Every round's labels are written under ``state_dir``; rerunning after a stop resumes
    from the last complete round instead of starting over."""
    adjacency = parse_adjacency(lines)
    labels, _ = propagate_labels(to_edges(adjacency), declared_ids(adjacency), rounds=rounds, state_dir=state_dir)
    write_counts(component_sizes(labels), output_path, "tab", "component", "size")
    return _read_counts(lines, output_path, "\t", "component", "size")


def components_edges_job(lines: DataFrame, output_path: str, rounds: int = JOB_ROUNDS) -> DataFrame:
    """Graph form: adjacency lines become edges, every edge endpoint is a seed (a lone id
    adds no vertex), five rounds run, and ``component,size`` lines are written in
    ascending component order. Returns the sizes read back."""
    edges = to_edges(parse_adjacency(lines))
    labels, _ = propagate_labels(edges, vertices(edges), rounds=rounds)
    write_counts(component_sizes(labels), output_path, "comma", "component", "size")
    return _read_counts(lines, output_path, ",", "component", "size")


def _read_counts(like: DataFrame, path: str, sep: str, key: str, value: str) -> DataFrame:
    parts = F.split(F.col("value"), sep)
    return like.sparkSession.read.text(path).select(
        parts.getItem(0).cast("bigint").alias(key), parts.getItem(1).cast("bigint").alias(value)
    )
