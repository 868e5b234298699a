"""Joins in which one key holds nearly all of the work."""

import pytest
from pyspark.sql import functions as F

from edgewise.operators import graph, skew


@pytest.fixture
def plain_shuffles(spark):
    """Shuffled joins whose partitions are neither broadcast nor merged."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(joined) -> float:
    """The share of the rows that the busiest task makes."""
    rows = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    return max(rows) / sum(rows)


@pytest.mark.parametrize("n_left, n_right", [(600, 600), (20_000, 1), (1, 20_000)])
def test_one_hot_key_is_split_over_tasks(spark, plain_shuffles, n_left, n_right):
    left = spark.range(n_left).select(F.lit(7).alias("k"), F.col("id").alias("a")).union(spark.range(20).select("id", "id"))
    right = spark.range(n_right).select(F.lit(7).alias("k"), F.col("id").alias("b")).union(spark.range(20).select("id", "id"))
    joined = skew.salted_join(left, right, "k", tasks=64)
    assert joined.columns == ["k", "a", "b"]
    plain = left.join(right, on="k")
    assert joined.count() == plain.count()
    assert joined.exceptAll(plain).isEmpty()
    assert largest_share(joined) < 0.5 < largest_share(plain)


def test_a_hub_sends_its_messages_from_many_tasks(spark, plain_shuffles):
    edges = spark.range(1, 20_001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    labels = graph.seed_labels(spark.range(50))
    assert largest_share(graph.messages(edges, labels)) < 0.5


def test_null_keys_and_empty_sides(spark):
    rows = spark.createDataFrame([(None, 1), (1, 2)], "k long, a long")
    other = spark.createDataFrame([(None, 3), (1, 4)], "k long, b long")
    assert [tuple(r) for r in skew.salted_join(rows, other, "k", tasks=4).collect()] == [(1, 2, 4)]
    assert skew.salted_join(rows.limit(0), other, "k").isEmpty()
    assert skew.hot_keys(rows.limit(0), "k") is None
