"""Approximate nearest neighbours by collision-counting hashing.

Every hash function is one random projection, kept as a sorted array of all vectors. A query
looks at a window around its own projection in each array and counts how often it meets a
vector there. Vectors met in at least ``THRESHOLD`` of the arrays are verified by their true
distance. While too few are near enough, the windows grow by the factor ``GROWTH``, as if the
vectors were hashed anew with wider buckets.

Vectors are dealt by hash into shards and queries into blocks, and each pair of a shard and a
block is one group of bounded size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
# A vector at the window's radius meets the query in 0.82 of the arrays on average.
WIDTH = 2.7
THRESHOLD = 0.66
GROWTH = 1.3
SHARD_VECTORS = 16_000
BLOCK_QUERIES = 4_000


class ProjectionIndex:
    """The sorted projections of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 29):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self._directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = (self.vectors @ self._directions).T
        self._order = np.argsort(projected, axis=1, kind="stable").astype(np.int32)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        # A vector's typical distance from the middle gives the scale of the first radius.
        self._first_radius = max(float(projected.std()) / 8, 1e-12)

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest found as ``(distance, id)``, ties by id, without ``own_id``."""
        center = query @ self._directions
        n = len(self.ids)
        met = np.zeros(n, np.int32)
        distance = np.full(n, np.inf)
        low = high = np.array([np.searchsorted(row, c) for row, c in zip(self._sorted, center)])
        radius = self._first_radius
        while True:
            half = WIDTH * radius / 2
            new_low = np.array([np.searchsorted(row, c - half) for row, c in zip(self._sorted, center)])
            new_high = np.array([np.searchsorted(row, c + half, side="right") for row, c in zip(self._sorted, center)])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            fresh = [self._order[j, a:b] for j, (a, b) in enumerate(zip(new_low, low))]
            fresh += [self._order[j, a:b] for j, (a, b) in enumerate(zip(high, new_high))]
            met += np.bincount(np.concatenate(fresh), minlength=n).astype(np.int32)
            low, high = new_low, new_high
            verify = np.flatnonzero((met >= THRESHOLD * PROJECTIONS) & np.isinf(distance))
            distance[verify] = np.sqrt(((self.vectors[verify] - query) ** 2).sum(axis=1))
            near = np.flatnonzero((distance <= radius) & (self.ids != own_id))
            if len(near) >= k or (high - low).min() == n:
                break
            radius *= GROWTH
        found = np.flatnonzero(np.isfinite(distance) & (self.ids != own_id))
        best = found[np.lexsort((self.ids[found], distance[found]))][:k]
        return list(zip(distance[best].tolist(), self.ids[best].tolist()))


def _search_group(k: int, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    rows: list[tuple[int, int, float]] = []
    if len(vectors) and len(queries):
        index = ProjectionIndex(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_list()))
        for own, vector in zip(queries["vec_id"], queries["vector"]):
            found = index.search(np.asarray(vector, np.float64), own, k)
            rows.extend((own, i, d) for d, i in found)
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(
    vectors: DataFrame,
    is_query,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` (a function of the
    id column) selects, its ``k`` nearest rows by Euclidean distance, ties by smaller id.

    Vectors that are null, all zero, or hold a null or non-finite component take no part, nor
    do rows without an id. Rows that share an id are one vector, the smallest of theirs.
    Vectors are compared with those of their own length only. An empty table gives an empty
    result; other columns are not read."""
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query = is_query(F.col("vec_id"))
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if(query).alias("queries")).first()
    shards, blocks = max(1, -(-counts["all"] // shard_vectors)), max(1, -(-counts["queries"] // block_queries))

    def numbered(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    size = F.size("vector").alias("size")
    left = rows.select("vec_id", "vector", size, dealt(shards).alias("shard"), numbered(blocks).alias("block"))
    right = rows.where(query).select("vec_id", "vector", size, dealt(blocks).alias("block"), numbered(shards).alias("shard"))
    keys = ["size", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        partial(_search_group, k), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
