"""Near-duplicate documents by SimHash and BK-trees.

A document's 64-bit fingerprint has a bit set where over half of its shingles' hashes have
it. Documents whose fingerprints differ in few bits are linked, and linked documents form
groups.

Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` blocks of
bits. Fingerprints that agree in a block form a shard and stand in one BK-tree, whose children
are keyed by their Hamming distance to the parent; a search follows only the edges within
the radius. A shard with more than ``TREE_SIZE`` fingerprints is split into several trees,
and its fingerprints are sent to each of them as queries. Each task reduces its links to a
forest, so no group's pairs leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts, without
from edgewise.operators.components import connected_components
from edgewise.session import new_work_dir, write_once

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
TREE_SIZE = 50_000
# Pairs of query and tree node looked at together; bounds a task's memory.
_PAIRS = 2_000_000
# The bits of each byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over shingles of words, A to Z in lower case, split at ASCII white space. A
    text with fewer words is one shingle; a text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    sets = np.zeros(64, np.int64)
    n = max(1, len(words) - shingle_words + 1)
    for start in range(0, n, 1_000_000):
        some = words[start : start + 1_000_000 + shingle_words - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(shingle_words)))) if n > 1 or len(some) == shingle_words else [b" ".join(some)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        for i, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            sets[8 * i : 8 * i + 8] += np.bincount(column, minlength=256) @ _BITS
    return int.from_bytes(np.packbits(sets * 2 > n).tobytes(), "big")


def _fingerprints(shingle_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in parts(batches):
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, fingerprint)``: each text's fingerprint as a signed 64-bit integer."""
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(partial(_fingerprints, shingle_words), f"doc_id {id_type}, fingerprint long")


class BKForest:
    """BK-trees over ``values``, one for each run of equal ``trees``, built and searched
    level by level for all trees together."""

    def __init__(self, trees: np.ndarray, values: np.ndarray):
        self._values = values
        n = len(values)
        roots = np.flatnonzero(np.concatenate([[True], trees[1:] != trees[:-1]]))
        self._tree_ids, self._roots = trees[roots], roots
        parent = np.repeat(roots, np.diff(np.append(roots, n)))
        open_nodes = np.setdiff1d(np.arange(n), roots, assume_unique=True)
        edge = np.full(n, -1, np.int64)  # parent and distance to it, as one number
        while len(open_nodes):
            distance = np.bitwise_count(values[open_nodes] ^ values[parent[open_nodes]])
            key = parent[open_nodes] * 128 + distance
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            # The first at a distance becomes the child there, the others go below it.
            children = open_nodes[first]
            edge[children] = key[first]
            parent[open_nodes] = children[which]
            rest = np.ones(len(open_nodes), bool)
            rest[first] = False
            open_nodes = open_nodes[rest]
        self._children = np.argsort(edge, kind="stable")
        self._edges = edge[self._children]

    def search(self, trees: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs ``(query, node)`` within ``radius``, in several portions."""
        at = np.minimum(np.searchsorted(self._tree_ids, trees), len(self._tree_ids) - 1)
        waiting = [(q, self._roots[at[q]]) for q in [np.flatnonzero(self._tree_ids[at] == trees)]]
        while waiting:
            queries, nodes = waiting.pop()
            if len(queries) > _PAIRS:
                half = len(queries) // 2
                waiting += [(queries[:half], nodes[:half]), (queries[half:], nodes[half:])]
                continue
            distance = np.bitwise_count(values[queries] ^ self._values[nodes]).astype(np.int64)
            near = distance <= radius
            yield queries[near], nodes[near]
            low = np.searchsorted(self._edges, nodes * 128 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self._edges, nodes * 128 + distance + radius, side="right")
            size = high - low
            if size.any():
                ends = np.cumsum(size)
                child = np.arange(ends[-1]) + np.repeat(low - (ends - size), size)
                waiting.append((np.repeat(queries, size), self._children[child]))


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items ``a`` and ``b`` one root, the smallest item of their group."""
    while len(a):
        ra, rb = group[a], group[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(group, np.maximum(ra, rb), np.minimum(ra, rb))
        while (group[group] != group).any():
            group[:] = group[group]


def _link_shards(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(tree, in_tree, fingerprint, doc_id)`` sorted by tree: the links of each
    tree's queries as a forest ``(src, dst)`` of documents. Trees are never cut, so a task
    holds one tree and its queries at least."""

    def links(table: pa.Table) -> pa.RecordBatch:
        tree, member, value, doc = (c.to_numpy(zero_copy_only=False) for c in table.columns)
        value = value.view(np.uint64)
        inside = np.flatnonzero(member)
        forest = BKForest(tree[inside], value[inside])
        group = np.arange(len(doc))
        for queries, nodes in forest.search(tree, value, radius):
            _join_groups(group, queries, inside[nodes])
        linked = np.flatnonzero(group != np.arange(len(doc)))
        return pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[group[linked]])], ["src", "dst"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < 4 * TREE_SIZE:
            continue
        table = pa.Table.from_batches(held)
        tree = table.column(0).to_numpy()
        whole = int(np.searchsorted(tree, tree[-1]))
        if whole:
            yield links(table.slice(0, whole))
            held = table.slice(whole).to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def fingerprint_links(marked: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """``(src, dst)``: links that join all documents of ``marked(fingerprint, doc_id)`` whose
    distinct fingerprints lie within ``radius`` bits, directly or through others."""
    blocks = radius + 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    keys = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("bits"))
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]
    rows = marked.select("fingerprint", "doc_id", F.explode(F.array(*keys)).alias("key")).select(
        "fingerprint", "doc_id", "key.block", "key.bits"
    )
    sizes = rows.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    shards = rows.join(sizes, on=["block", "bits"]).withColumn("trees", F.ceil(F.col("size") / tree_size).cast("int"))
    own = F.pmod(F.hash("fingerprint"), F.col("trees"))
    queries = shards.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("part"))
    # A tree's name is a hash; two trees that share one only make each other larger.
    named = queries.select(
        F.xxhash64("block", "bits", "part").alias("tree"), (F.col("own") == F.col("part")).alias("in_tree"), "fingerprint", "doc_id"
    )
    spread = named.repartition(F.col("tree")).sortWithinPartitions("tree")
    return spread.mapInArrow(partial(_link_shards, radius), "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document: documents whose
    fingerprints differ in at most ``radius`` bits are linked, and a component is named by the
    smallest id that links lead to.

    Ids are integers. Null and empty texts have fingerprint 0 and are linked with each
    other. A row without an id is returned, is no link's end, and gets the component of the
    documents with its fingerprint, null if there are none. Repeated rows stay. An empty table
    gives an empty result; other columns are not read."""
    spark = docs.sparkSession
    base = new_work_dir(spark, "near-dedup")
    marks = spark.read.parquet(write_once(fingerprints(docs, id_col, text_col, shingle_words), f"{base}/fingerprints"))
    # One document stands for all with its fingerprint.
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("doc_id"))
    distinct = spark.read.parquet(write_once(distinct.where(F.col("doc_id").isNotNull()), f"{base}/distinct"))
    links = spark.read.parquet(write_once(fingerprint_links(distinct, radius), f"{base}/links"))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    linked = connected_components(links, ends, state_dir=f"{base}/components")
    named = distinct.join(linked, distinct["doc_id"] == linked["id"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marks.join(named, on="fingerprint", how="left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest
    id. All columns are returned unchanged; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), id_col)
