"""Connected components: minimum-label propagation and undirected components.

Minimum-label propagation
-------------------------
After round ``r`` a vertex's label is the smallest seed that reaches it along at most
``r`` directed edges. The batch jobs stop after exactly five rounds, which splits any
component with a vertex more than five hops from its smallest id; ``rounds=None`` runs
until a round changes no label.

Each round sends labels only from vertices whose label changed in the previous round
(the frontier). That is exact for synchronous rounds: an unchanged vertex already sent
its label, and its targets already took it into account. Late rounds, which move a few
labels along long chains, therefore touch only the edges of the frontier.

The edges are cleaned once (nulls, self-loops and repeats removed; none can lower a
label), their hub sources spread over salts, hash-partitioned by ``(src, salt)`` and
cached, so the per-round join shuffles only the frontier. Each round writes one table
``(id, component, changed)`` as Parquet in durable storage; the next round starts from
the written copy, and a stopped run resumes from its last complete round.

Runs to convergence first collapse the sets of vertices joined by two-way edges, which
are strongly connected, and propagate only between those sets
(:func:`propagate_to_convergence`).

Undirected components
---------------------
:func:`connected_components` uses the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014), which needs
O(log^2 n) rounds rather than one round per hop of the longest path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.operators import skew
from edgewise.session import complete_attempt, list_dir, new_work_dir, write_once

# Rounds of the batch jobs' propagation.
JOB_ROUNDS = 5
# Frontiers up to this many vertices use the change-only round (see propagate_labels).
SMALL_FRONTIER_ROWS = 200_000
# A run may be finished another way once a round changes at most one label in so many.
FEW_CHANGES = 100


@dataclass(frozen=True)
class RoundStats:
    """What one propagation round did: vertices whose label changed or appeared, and
    vertices labeled after the round (-1 when not counted)."""

    round: int
    changed: int
    labeled: int


class NotConvergedError(RuntimeError):
    """A run to convergence reached its round limit while labels were still changing."""


def _round_dir(state_dir: str, r: int) -> str:
    return f"{state_dir.rstrip('/')}/round={r:05d}"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a round's table once as Parquet and continue from the written copy, which
    cuts the lineage and survives executor loss and restarts."""
    return df.sparkSession.read.parquet(write_once(df, path))


def _write_state(df: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Write a round's ``(id, component, changed)`` state and return it read back, with
    the numbers of changed and of all rows, gathered by the write job itself (or counted
    from the saved copy when a restarted run finds the round already written)."""
    spark = df.sparkSession
    done = complete_attempt(spark, path)
    if done is not None:
        saved = spark.read.parquet(done)
        return saved, saved.where(F.col("changed")).count(), saved.count()
    seen = Observation()
    observed = df.observe(
        seen, F.count_if(F.col("changed")).alias("changed"), F.count(F.lit(1)).alias("rows")
    )
    written = write_once(observed, path)
    metrics = seen.get
    return spark.read.parquet(written), int(metrics["changed"]), int(metrics["rows"])


def _read_round(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(complete_attempt(spark, path))


def _complete_rounds(spark: SparkSession, state_dir: str, what: str) -> list[int]:
    done = []
    for name in list_dir(spark, state_dir):
        if name.startswith("round="):
            r = int(name.split("=", 1)[1])
            if complete_attempt(spark, f"{_round_dir(state_dir, r)}/{what}") is not None:
                done.append(r)
    return sorted(done)


def prepare_edges(
    edges: DataFrame,
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Clean, salt and partition the edges used by every propagation round.

    Returns ``(edges(src, dst, salt), hot(hot_key, salts) or None)``. Nulls, self-loops
    and repeats are removed (none can lower a label). Sources with more
    than ``1 / tasks`` of the distinct edges are hot; their edges are spread by target, so no
    single task carries a hub's fan-out. With no hot source every salt is 0 and the rounds
    skip the salting joins. The result is hash-partitioned by
    ``(src, salt)`` and cached, so each round shuffles only the frontier; its lineage is
    short and deterministic, so a lost partition is recomputed from the input."""
    spark = edges.sparkSession
    clean = (
        edges.select("src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    hot = skew.hot_keys(clean, "src", tasks)
    if hot is None:
        salted = clean.withColumn("salt", F.lit(0))
    else:
        salted = skew.spread(clean, "src", hot, by=["dst"])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = salted.repartition(parts, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    return prepared, hot


def _best_messages(prepared: DataFrame, hot: DataFrame | None, frontier: DataFrame) -> DataFrame:
    """``(id, best)``: the smallest label sent to each target by the frontier. Messages
    are reduced per target partially on the map side before the shuffle."""
    if hot is None:
        sent = frontier.select("id", "component").withColumn("salt", F.lit(0))
    else:
        sent = skew.replicate(frontier.select("id", "component"), "id", hot)
    sent = sent.select(F.col("id").alias("src"), F.col("salt"), F.col("component").alias("sent"))
    msgs = prepared.join(sent, on=["src", "salt"], how="inner")
    return msgs.groupBy(F.col("dst").alias("id")).agg(F.min("sent").alias("best"))


def propagation_round(prepared: DataFrame, hot: DataFrame | None, labels: DataFrame, frontier: DataFrame) -> DataFrame:
    """The state after one round, ``(id, component, changed)``.

    Messages go from the frontier along the prepared edges. A target takes the smallest
    one when it beats the current label or it had none; ``changed`` marks those
    vertices. One full outer join merges the messages into all labels."""
    best = _best_messages(prepared, hot, frontier)
    merged = labels.select("id", "component").join(best, on="id", how="full_outer")
    changed = F.col("best").isNotNull() & (F.col("component").isNull() | (F.col("best") < F.col("component")))
    return merged.select(
        "id",
        F.when(changed, F.col("best")).otherwise(F.col("component")).alias("component"),
        changed.alias("changed"),
    ).where(F.col("component").isNotNull() | F.col("best").isNotNull())


def round_changes(prepared: DataFrame, hot: DataFrame | None, labels: DataFrame, frontier: DataFrame) -> DataFrame:
    """``(id, component)``: only the vertices whose label drops or appears in one round.

    For small frontiers: the messages are matched to the labels with an inner join and
    an anti-join, both of which adaptive execution can run by broadcasting the small
    message side, so the label table is scanned but not shuffled."""
    best = _best_messages(prepared, hot, frontier)
    current = labels.select("id", F.col("component").alias("current"))
    matched = best.join(current, on="id", how="inner")
    lowered = matched.where(F.col("best") < F.col("current")).select("id", F.col("best").alias("component"))
    fresh = best.join(matched.select("id"), on="id", how="left_anti").select("id", F.col("best").alias("component"))
    return lowered.unionByName(fresh)


def apply_changes(labels: DataFrame, changed: DataFrame) -> DataFrame:
    """The state ``(id, component, changed)`` after applying a small set of changes: the
    other labels pass through an anti-join with the changes (broadcastable), unshuffled."""
    kept = labels.select("id", "component").join(changed.select("id"), on="id", how="left_anti")
    return kept.withColumn("changed", F.lit(False)).unionByName(
        changed.select("id", "component").withColumn("changed", F.lit(True))
    )


def propagate_labels(
    edges: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int | None = JOB_ROUNDS,
    max_rounds: int | None = None,
    state_dir: str | None = None,
    count_labeled: bool = False,
    initial: DataFrame | None = None,
    tasks: int | None = None,
    small_frontier_rows: int = SMALL_FRONTIER_ROWS,
    finish: Callable[[DataFrame, DataFrame, RoundStats], list[RoundStats] | None] | None = None,
) -> tuple[DataFrame, list[RoundStats]]:
    """Minimum-label propagation along directed ``edges(src, dst)`` from ``seeds(id)``
    (each labeled with itself) or from ``initial(id, component)`` labels.

    ``rounds=k`` returns the labels after exactly ``k`` rounds (stopping early once a
    round changes nothing, since later rounds would not either). ``rounds=None`` runs
    until a round changes no label and raises :class:`NotConvergedError` if labels
    still change after ``max_rounds`` rounds. Returns ``(labels(id, component),
    stats)`` with one :class:`RoundStats` per round that changed a label.

    Every round's state is written as Parquet under ``state_dir`` (default: a fresh
    folder under the shared checkpoint folder); a rerun with the same ``state_dir`` and
    inputs resumes after the last complete round.

    A round whose frontier has at most ``small_frontier_rows`` vertices and at most a
    tenth of the labeled ones first writes just the changes and then applies them with
    an anti-join, so the long tail of rounds that move a few labels along chains never
    shuffles the label table. Larger frontiers merge messages into the labels with one
    full outer join.

    Once few labels change, ``finish(edges, state, stats of the last round)`` may return the stats of
    all remaining rounds; the labels returned are then those of the last round run here. If it
    returns None, it is asked again after twice as many rounds."""
    spark = edges.sparkSession
    if state_dir is None:
        state_dir = new_work_dir(spark, "propagation")
    # A run to convergence may take one more round to see that nothing changes.
    limit = rounds if rounds is not None else max_rounds + 1 if max_rounds is not None else None

    def path(r: int) -> str:
        return f"{_round_dir(state_dir, r)}/state"

    # Rounds beyond the wanted one may be left from a longer run.
    done = [r for r in _complete_rounds(spark, state_dir, "state") if rounds is None or r <= rounds]
    stats: list[RoundStats] = []
    if done:
        start = done[-1]
        for r in range(1, start + 1):
            saved = _read_round(spark, path(r))
            n = saved.where(F.col("changed")).count()
            if n:
                stats.append(RoundStats(r, n, saved.count() if count_labeled else -1))
        state = _read_round(spark, path(start))
        if start > 0 and state.where(F.col("changed")).isEmpty():
            return state.select("id", "component"), stats
    else:
        start = 0
        labels0 = initial.select("id", "component") if initial is not None else seed_labels_of(seeds)
        state = _write(labels0.where(F.col("id").isNotNull()).withColumn("changed", F.lit(True)), path(0))

    prepared, hot = prepare_edges(edges, tasks)
    try:
        frontier_rows = labeled_rows = None
        ask_from = 0
        for r in count(start + 1) if limit is None else range(start + 1, limit + 1):
            labels = state.select("id", "component")
            frontier = state.where(F.col("changed")).select("id", "component")
            if frontier_rows is not None and frontier_rows <= min(small_frontier_rows, labeled_rows // 10):
                changes = _write(round_changes(prepared, hot, labels, frontier), f"{_round_dir(state_dir, r)}/changes")
                step = apply_changes(labels, changes)
            else:
                step = propagation_round(prepared, hot, labels, frontier)
            state, n_changed, n_rows = _write_state(step, path(r))
            if n_changed == 0:
                return state.select("id", "component"), stats
            stats.append(RoundStats(r, n_changed, n_rows if count_labeled else -1))
            frontier_rows, labeled_rows = n_changed, n_rows
            if finish is not None and r >= ask_from and n_changed <= n_rows // FEW_CHANGES:
                rest = finish(prepared, state, RoundStats(r, n_changed, n_rows))
                if rest is not None:
                    return state.select("id", "component"), stats + rest
                ask_from = 2 * r
    finally:
        prepared.unpersist()
    if rounds is None:
        raise NotConvergedError(f"labels still changed after {limit - 1} rounds; raise max_rounds to go on")
    return state.select("id", "component"), stats


def collapse_two_way_edges(edges: DataFrame, vertex_ids: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Collapse each set of vertices joined by edges listed in both directions to one vertex.

    Returns ``groups(id, group)``, where a group is named after its smallest id, for the ends of
    ``edges`` and ``vertex_ids(id)``, and the edges ``(src, dst)`` between different groups."""
    clean = edges.select("src", "dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    pairs = clean.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.max((F.col("src") == lo).cast("int")).alias("fwd"), F.max((F.col("src") == hi).cast("int")).alias("bwd")
    )
    two_way = pairs.where((F.col("fwd") == 1) & (F.col("bwd") == 1)).select(
        F.col("lo").alias("src"), F.col("hi").alias("dst")
    )
    ids = vertex_ids.select("id").unionByName(clean.select(F.col("src").alias("id"))).unionByName(clean.select(F.col("dst").alias("id")))
    groups = connected_components(two_way, ids, state_dir=f"{state_dir}/groups")
    groups = _write(groups.withColumnRenamed("component", "group"), f"{state_dir}/group_of")
    src_g = groups.select(F.col("id").alias("src"), F.col("group").alias("gsrc"))
    dst_g = groups.select(F.col("id").alias("dst"), F.col("group").alias("gdst"))
    between = clean.join(src_g, on="src").join(dst_g, on="dst").where(F.col("gsrc") != F.col("gdst"))
    return groups, between.select(F.col("gsrc").alias("src"), F.col("gdst").alias("dst"))


def propagate_to_convergence(
    edges: DataFrame,
    seeds: DataFrame,
    max_rounds: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Labels of minimum-label propagation at convergence: for each vertex some seed
    reaches, the smallest such seed. Equal to ``propagate_labels(rounds=None)`` but
    needs far fewer rounds on mostly two-way graphs.

    Vertices joined by edges listed in both directions reach each other, so each set
    connected by such two-way edges is strongly connected. Those sets are found as
    undirected components of the two-way edges (large-star / small-star, O(log^2 n)
    rounds); every set starts with the smallest seed among its members, and labels are
    then propagated along the remaining one-way edges between sets only. Chains of
    two-way edges, which take one propagation round per hop, collapse to one node."""
    base = state_dir or new_work_dir(edges.sparkSession, "convergence")
    seed_ids = seeds.select("id").where(F.col("id").isNotNull())
    groups, group_edges = collapse_two_way_edges(edges, seed_ids, base)
    group_seeds = seed_ids.join(groups, on="id").groupBy(F.col("group").alias("id")).agg(F.min("id").alias("component"))
    group_labels, _ = propagate_labels(
        group_edges, rounds=None, max_rounds=max_rounds, state_dir=f"{base}/rounds", initial=group_seeds
    )
    labeled = group_labels.select(F.col("id").alias("group"), "component")
    return groups.join(labeled, on="group", how="inner").select("id", "component")


def seed_labels_of(seeds: DataFrame) -> DataFrame:
    """Distinct seed ids, each labeled with itself."""
    return seeds.select("id").where(F.col("id").isNotNull()).distinct().select("id", F.col("id").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size)``: vertices per label."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def size_distribution(sizes: DataFrame) -> DataFrame:
    """``(size, num_components)``: how many components have each exact size."""
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("num_components"))


# ------------------------------------------------------------ undirected components


def _large_star(e: DataFrame) -> DataFrame:
    """Large-star step on undirected edges ``(hi, lo)``, hi > lo: every vertex u links
    each larger neighbor v to the smallest of u and its neighbors."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(low, on="u", how="inner")
    return linked.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Small-star step: every vertex u and its smaller neighbors are linked to the
    smallest of those neighbors."""
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    leaves = e.join(low, on="hi", how="inner").where(F.col("lo") != F.col("m"))
    leaves = leaves.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return leaves.unionByName(low.select("hi", F.col("m").alias("lo"))).distinct()


def _weight(e: DataFrame) -> tuple:
    """The number of edges and the sum of all their ends. A star step never adds an edge, and
    one that it moves gets a smaller end, so both stay the same only if no edge has changed."""
    hi, lo = (F.col(end)["id"] if isinstance(e.schema[end].dataType, T.StructType) else F.col(end) for end in ("hi", "lo"))
    ends = hi.cast("decimal(38,0)") + lo
    return tuple(e.agg(F.count(F.lit(1)), F.sum(ends)).first())


def connected_components(
    edges: DataFrame,
    vertex_ids: DataFrame,
    max_rounds: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """``(id, component)``: weakly connected components, each vertex of ``vertex_ids``
    labeled with the smallest id in its component (isolated vertices with themselves).

    Edge direction, repeats and self-loops do not matter. To search several graphs at once, name a
    vertex by a struct of its graph and its integer ``id``. Each round is a large-star and
    a small-star step whose result is written as Parquet under ``state_dir`` (default: a
    fresh folder under the shared checkpoint folder), so a stopped run resumes. The run
    ends when neither step changes the edges: every component is then a star around its
    smallest vertex."""
    spark = edges.sparkSession
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    e = e.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()

    def path(r: int) -> str:
        return f"{_round_dir(state_dir, r)}/edges"

    if state_dir is None:
        state_dir = new_work_dir(spark, "components")
    done = _complete_rounds(spark, state_dir, "edges")
    r = done[-1] if done else 0
    e = _read_round(spark, path(r)) if done else _write(e, path(0))
    before, weight = None, _weight(e)
    while weight != before:
        r += 1
        if max_rounds is not None and r > max_rounds:
            raise NotConvergedError(f"components not settled after {max_rounds} rounds")
        e = _write(_small_star(_large_star(e)), path(r))
        before, weight = weight, _weight(e)
    ids = vertex_ids.select("id").where(F.col("id").isNotNull()).distinct()
    parent = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return ids.join(parent, on="id", how="left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
