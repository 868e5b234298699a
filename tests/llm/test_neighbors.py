import math

import numpy as np
import pytest

from edgewise.llm.neighbors import nearest


def brute_force(rows, k):
    rows = [(i, np.array(v, np.float64)) for i, v in rows]
    out = {}
    for q, x in rows:
        if q % 10 == 0:
            found = sorted((math.sqrt(((x - y) ** 2).sum()), i) for i, y in rows if i != q and len(x) == len(y))
            out[q] = found[:k]
    return out


@pytest.mark.parametrize("shard, block", [(150, 7), (100_000, 100_000)])
def test_recall_against_brute_force(spark, shard, block):
    rng = np.random.default_rng(7)
    centers = rng.standard_normal((12, 24))
    vectors = (centers[rng.integers(0, 12, 900)] + 0.4 * rng.standard_normal((900, 24))).astype(np.float32)
    vectors[100:130] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [None] + [1.0] * 23), (1003, [float("nan")] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*rows, *odd, rows[5]]], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest(df, lambda i: i % 10 == 0, 10, shard_vectors=shard, block_queries=block).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    expected = brute_force(rows, 10)
    assert found.keys() == expected.keys()
    hits = sum(len({i for _, i in found[q]} & {i for _, i in near}) for q, near in expected.items())
    assert hits >= 0.95 * sum(map(len, expected.values()))
    assert [i for _, i in found[100]] == list(range(101, 111))
    assert all(near == sorted(near) for near in found.values())


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    rows = nearest(df, lambda i: i == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(0, 1, 1)]
    assert nearest(df.limit(0), lambda i: i == 0).collect() == []
