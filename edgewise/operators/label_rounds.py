"""What each round of minimum-label propagation changes, until no label changes.

Most rounds of a long run move a few labels along chains. The labels at convergence are known
sooner (:func:`~edgewise.operators.components.propagate_to_convergence`), and a vertex that has
its last label never changes again. The vertices still waiting for theirs fall apart into
groups that no edge joins, so once few labels move, each group plays its remaining rounds in one
task. While a group is too large for that, the rounds go on over the whole graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import RoundStats, connected_components, propagate_labels, propagate_to_convergence
from edgewise.session import new_work_dir
from edgewise.sources.stage import stage

# Edges that a task may hold to play the last rounds of a group: a few MB.
GROUP_EDGES = 100_000


def _play(edges: pd.DataFrame) -> pd.DataFrame:
    """``(round, changed, appeared)`` for the rounds that one group still needs, from 1."""
    ids, ends = np.unique(np.concatenate([edges["src"], edges["dst"]]), return_inverse=True)
    src, dst = ends[: len(edges)], ends[len(edges) :]
    given = pd.concat([edges["src_label"], edges["dst_label"]])
    there = given.notna().to_numpy()
    names, ranks = np.unique(given[there].to_numpy("int64"), return_inverse=True)
    none = len(names)
    label = np.full(len(ids), none)
    label[ends[there]] = ranks
    moved = np.zeros(len(ids), bool)
    moved[src[edges["src_changed"].to_numpy(bool)]] = True
    rounds = []
    while moved.any():
        sent = moved[src]
        best = label.copy()
        np.minimum.at(best, dst[sent], label[src[sent]])
        moved = best < label
        rounds.append((len(rounds) + 1, int(moved.sum()), int((moved & (label == none)).sum())))
        label = best
    return pd.DataFrame(rounds, columns=["round", "changed", "appeared"])


def label_changes(edges: DataFrame, seeds: DataFrame, group_edges: int = GROUP_EDGES) -> list[RoundStats]:
    """One :class:`RoundStats` for each round of propagation from ``seeds(id)`` along directed
    ``edges(src, dst)`` that changes a label."""
    folder = new_work_dir(edges.sparkSession, "label-changes")
    last: list[DataFrame] = []

    def finish(links: DataFrame, state: DataFrame, done: RoundStats) -> list[RoundStats] | None:
        if not last:
            last.append(stage(propagate_to_convergence(edges, seeds).withColumnRenamed("component", "last"), f"{folder}/last"))
        here = f"{folder}/round={done.round:05d}"
        waits = F.col("component").isNull() | (F.col("component") > F.col("last"))
        active = last[0].join(state, "id", "left").select(
            "id", F.col("component").alias("label"), F.coalesce("changed", F.lit(False)).alias("changed"), waits.alias("waits")
        )
        active = stage(active.where("waits OR changed"), f"{here}/active")
        senders = active.select(*(F.col(c).alias("src" if c == "id" else f"src_{c}") for c in active.columns))
        waiting = active.where("waits").select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
        left = stage(links.select("src", "dst").join(senders, "src").join(waiting, "dst"), f"{here}/edges")
        groups = connected_components(left.where("src_waits"), waiting.select(F.col("dst").alias("id")), state_dir=f"{here}/groups")
        grouped = stage(left.join(groups.withColumnRenamed("id", "dst"), "dst"), f"{here}/grouped")
        if not grouped.groupBy("component").count().where(F.col("count") > group_edges).isEmpty():
            return None
        played = grouped.groupBy("component").applyInPandas(_play, "round INT, changed BIGINT, appeared BIGINT")
        rounds = played.groupBy("round").agg(F.sum("changed"), F.sum("appeared")).where("sum(changed) > 0").orderBy("round")
        stats, labeled = [], done.labeled
        for r, changed, appeared in rounds.collect():
            labeled += appeared
            stats.append(RoundStats(done.round + r, changed, labeled))
        return stats

    _, stats = propagate_labels(edges, seeds, rounds=None, count_labeled=True, finish=finish)
    return stats
