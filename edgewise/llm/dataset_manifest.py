"""Merkle manifest of a table, and proofs that its rows are unchanged.

Each row is a leaf. The leaves of a group (a source, say) form a tree in the order of their
keys, in which every three neighbouring nodes become one; the roots of all groups form a tree
of the same kind, whose root stands for the whole table.

The leaves are kept in order in parts of bounded size. A part can derive every node whose
leaves it holds. For the proofs of all its leaves together it lacks only the neighbours at
the two edges of what it derives, level by level. These coordinates are computed first and
fetched once for each part; the part then derives the inner nodes and writes out each proof.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.session import new_work_dir, write_once

FAN_OUT = 3
# Levels that a task derives at a time, from at most FAN_OUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 9
# Leaves of a part, about.
PART_LEAVES = 20_000
# The number of the tree over all groups' roots; the groups' own trees count from 0.
TOP = -1

_NODE = "tree long, level int, index long, width long, digest string"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a record: each field as its length in UTF-8 bytes, a colon and
    its value, so that no two records read alike; a null field is a dash."""

    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _hash(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _parents(digests: Sequence[str]) -> list[str]:
    return [_hash(digests[i : i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)]


def _up(n: int) -> int:
    return -(-n // FAN_OUT)


# ------------------------------------------------------------------ the tree


def _place(leaves: DataFrame, part_leaves: int, folder: str) -> tuple[DataFrame, int]:
    """The leaves with their ``part``, ``tree``, place ``index`` in it and the tree's ``width``,
    and the number of trees. Trees are numbered in the order of their groups."""
    spark = leaves.sparkSession
    order = ["group", "key", "leaf", "row"]
    parts = max(1, math.ceil(leaves.count() / part_leaves))
    dealt = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The number holds the partition above 33 bits for the place in it.
    numbered = dealt.withColumn("slot", F.monotonically_increasing_id())
    ordered = spark.read.parquet(write_once(numbered, f"{folder}/ordered"))
    ordered = ordered.withColumn("part", F.shiftright("slot", 33)).withColumn("slot", F.col("slot").bitwiseAND((1 << 33) - 1))

    # One row for each part and group: few beside the leaves.
    spans = ordered.groupBy("part", "group").agg(F.min("slot").alias("first"), F.count(F.lit(1)).alias("held"))
    in_group = Window.partitionBy("group")
    earlier = in_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    spans = spans.withColumn("width", F.sum("held").over(in_group))
    spans = spans.withColumn("opens", (F.col("before") == 0).cast("long"))
    opened = spans.groupBy("part").agg(F.sum("opens").alias("opened"))
    opened = opened.select(
        F.col("part"), (F.sum("opened").over(Window.orderBy("part")) - F.col("opened")).alias("trees_before")
    )
    rank = F.sum("opens").over(Window.partitionBy("part").orderBy("group"))
    spans = spans.join(opened, "part").withColumn("tree", F.col("trees_before") + rank - 1)
    spans = spark.read.parquet(write_once(spans, f"{folder}/spans")).alias("spans")

    same = (ordered["part"] == F.col("spans.part")) & ordered["group"].eqNullSafe(F.col("spans.group"))
    index = (F.col("slot") - F.col("first") + F.col("before")).alias("index")
    placed = ordered.join(spans, same).select(ordered["part"], "tree", index, "width", "key", "leaf", "claimed")
    trees = spans.agg(F.max("tree")).first()[0]
    return spark.read.parquet(write_once(placed, f"{folder}/placed")), 0 if trees is None else trees + 1


def _derive_block(levels: int, nodes: pa.Table) -> pa.Table:
    """All nodes up to ``levels`` above a block of neighbouring nodes of one tree and level."""
    nodes = nodes.sort_by("index")
    tree, level, index, width = (nodes.column(c)[0].as_py() for c in ("tree", "level", "index", "width"))
    digests = nodes.column("digest").to_pylist()
    rows = []
    for _ in range(levels):
        if width == 1:
            break
        digests, index, width, level = _parents(digests), index // FAN_OUT, _up(width), level + 1
        rows += [(tree, level, index + i, width, digest) for i, digest in enumerate(digests)]
    columns = zip(*rows) if rows else [()] * 5
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["tree", "level", "index", "width", "digest"])


def _all_nodes(leaves: DataFrame, widest: int, block_levels: int, folder: str) -> DataFrame:
    """``leaves`` (nodes of level 0) and every node above them, until each tree has one root."""
    spark = leaves.sparkSession
    nodes = lowest = leaves
    level = 0
    while widest > 1:
        block = F.floor(F.col("index") / FAN_OUT**block_levels)
        above = lowest.groupBy("tree", block).applyInArrow(lambda held: _derive_block(block_levels, held), _NODE)
        above = spark.read.parquet(write_once(above, f"{folder}/above={level}"))
        level += block_levels
        widest = math.ceil(widest / FAN_OUT**block_levels)
        nodes, lowest = nodes.unionByName(above), above.where(F.col("level") == level)
    return nodes


# ---------------------------------------------------------------- the proofs


def missing_nodes(first: int, end: int, width: int) -> Iterator[tuple[int, int]]:
    """``(level, index)`` of the nodes that the proofs of the leaves ``first`` to ``end - 1`` need
    and that these leaves cannot derive, in a tree of ``width`` leaves."""
    level = 0
    while width > 1:
        start, stop = first - first % FAN_OUT, min(width, _up(end) * FAN_OUT)
        yield from ((level, i) for i in (*range(start, first), *range(end, stop)))
        first, end, width, level = start // FAN_OUT, _up(end), _up(width), level + 1


def _request(trees: int, key: tuple, spans: pa.Table) -> pa.Table:
    """The union of the nodes that a part lacks, in the trees of its leaves and in the top one."""
    held = [tuple(s[c] for c in ("tree", "first", "end", "width")) for s in spans.to_pylist()]
    held.append((TOP, min(h[0] for h in held), max(h[0] for h in held) + 1, trees))
    rows = [(key[0].as_py(), tree, level, i) for tree, first, end, width in held for level, i in missing_nodes(first, end, width)]
    columns = zip(*rows) if rows else [()] * 4
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "tree", "level", "index"])


class _Branch:
    """What a part knows of one tree: on each level the neighbouring nodes from ``starts`` on."""

    def __init__(self, tree: int, first: int, width: int, digests: list[str], fetched: dict[tuple[int, int, int], str]):
        self.starts: list[int] = []
        self.levels: list[list[str]] = []
        while width > 1:
            end, start = first + len(digests), first - first % FAN_OUT
            stop = min(width, _up(end) * FAN_OUT)
            level = len(self.levels)
            left = [fetched[tree, level, i] for i in range(start, first)]
            digests = [*left, *digests, *(fetched[tree, level, i] for i in range(end, stop))]
            self.starts.append(start)
            self.levels.append(digests)
            digests, first, width = _parents(digests), start // FAN_OUT, _up(width)
        self.root = digests[0]

    def runs(self, index: int) -> Iterator[tuple[int, list[str]]]:
        """For each level the place of the leaf's branch in its run of neighbours, and the run."""
        for start, digests in zip(self.starts, self.levels):
            place = index % FAN_OUT
            at = index - place - start
            yield place, digests[at : at + FAN_OUT]
            index //= FAN_OUT


def _prove(trees: int, leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """The proof of each leaf of a part, and the root that its claimed digest leads to."""
    leaves = leaves.sort_by([("tree", "ascending"), ("index", "ascending")])
    fetched = {(n["tree"], n["level"], n["index"]): n["digest"] for n in nodes.to_pylist()}
    tree_of, index_of, widths, digests, claims = (leaves.column(c).to_pylist() for c in ("tree", "index", "width", "leaf", "claimed"))
    starts = [i for i, tree in enumerate(tree_of) if i == 0 or tree != tree_of[i - 1]]
    branches = [
        _Branch(tree_of[a], index_of[a], widths[a], digests[a:b], fetched) for a, b in zip(starts, [*starts[1:], len(tree_of)])
    ]
    first_tree = tree_of[0]
    top = _Branch(TOP, first_tree, trees, [b.root for b in branches], fetched)
    siblings: list[str] = []
    ends, roots, folded = [0], [], []
    for tree, index, claim in zip(tree_of, index_of, claims):
        branch = branches[tree - first_tree]
        for known, at in ((branch, index), (top, tree)):
            for place, run in known.runs(at):
                siblings += run[:place]
                siblings += run[place + 1 :]
                run[place] = claim
                claim = _hash(run)
        ends.append(len(siblings))
        roots.append(branch.root)
        folded.append(claim)
    proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(siblings, pa.string()))
    return pa.table(
        [leaves.column("key"), leaves.column("leaf"), pa.array(roots), pa.array([top.root] * len(roots)), proofs, pa.array(folded)],
        names=["key", "leaf", "group_root", "root", "proof", "folded_root"],
    )


def audit(
    docs: DataFrame,
    fields: Sequence[str],
    received: dict[str, str] | None = None,
    key_col: str = "doc_id",
    group_col: str = "source",
    part_leaves: int = PART_LEAVES,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """``(key, leaf, group_root, root, proof, folded_root, verified)`` for each row of ``docs``.

    ``leaf`` is the :func:`record_digest` of ``fields``, ``group_root`` the root of the row's
    group, ``root`` that of the table. ``proof`` lists the digests that lead from the leaf to the
    root, level by level and from left to right. ``received`` names, for fields that came back from
    elsewhere, the column that holds them: ``folded_root`` is what the record as received and the
    proof lead to, and ``verified`` tells whether that is the root.

    Rows without a group form the first group and rows without a key come first in theirs; rows
    with the same key are ordered by their digest, and repeated rows are leaves of their own. An
    empty table gives an empty result. Columns that are not named are not read."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "manifest")
    received = received or {}
    leaves = docs.select(
        docs[group_col].cast("string").alias("group"),
        docs[key_col].alias("key"),
        record_digest([docs[f] for f in fields]).alias("leaf"),
        record_digest([docs[received.get(f, f)] for f in fields]).alias("claimed"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = spark.read.parquet(write_once(leaves, f"{folder}/leaves"))
    placed, trees = _place(leaves, part_leaves, folder)

    level = F.lit(0).alias("level")
    widest = placed.agg(F.max("width")).first()[0] or 0
    nodes = _all_nodes(placed.select("tree", level, "index", "width", F.col("leaf").alias("digest")), widest, block_levels, f"{folder}/groups")
    roots = nodes.where(F.col("width") == 1)
    top = roots.select(F.lit(TOP).cast("long").alias("tree"), level, F.col("tree").alias("index"), F.lit(trees).cast("long").alias("width"), "digest")
    nodes = nodes.unionByName(_all_nodes(top, trees, block_levels, f"{folder}/top"))

    spans = placed.groupBy("part", "tree", "width").agg(F.min("index").alias("first"), (F.max("index") + 1).alias("end"))
    wanted = spans.groupBy("part").applyInArrow(lambda key, held: _request(trees, key, held), "part long, tree long, level int, index long")
    fetched = wanted.join(nodes, ["tree", "level", "index"]).select("part", "tree", "level", "index", "digest")

    result = f"key {docs.schema[key_col].dataType.simpleString()}, leaf string, group_root string, root string, proof array<string>, folded_root string"
    proved = placed.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(lambda held, more: _prove(trees, held, more), result)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
