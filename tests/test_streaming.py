"""Streaming ingest of landing files, restarts, and merges of degrees."""

import datetime as dt
import os

from edgewise.plans import degree_jobs
from edgewise.streaming import (
    ComponentBatchWriter,
    FeedBatchWriter,
    ingested_edges,
    quarantined_lines,
    run_feed_ingest,
    streamed_components,
)
from edgewise.streaming.feed import streamed_degree_distribution
from edgewise.operators.degrees import degree_distribution

SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
T0 = dt.datetime(2026, 3, 1, 0, 0)


def deliver(spark, landing, name, rows, minutes):
    """Write one delivery (landing file) whose modification time is its arrival."""
    at = T0 + dt.timedelta(minutes=minutes)
    df = spark.createDataFrame([(f, n, at, line) for f, n, line in rows], SCHEMA).coalesce(1)
    path = f"{landing}/{name}"
    df.write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.utime(f"{path}/{f}", (at.timestamp(), at.timestamp()))
    return df


def test_replayed_batch_keeps_its_finished_output(spark, scratch):
    out = f"{scratch}/out"
    batch = spark.createDataFrame([("a.csv", 1, T0, "4,5"), ("a.csv", 2, T0, "x")], SCHEMA)
    writer = FeedBatchWriter(out)
    writer(batch, 0)
    writer(batch, 0)
    assert ingested_edges(spark, out).count() == 1
    assert quarantined_lines(spark, out).count() == 1
    writer(batch, 1)
    assert ingested_edges(spark, out).count() == 1


def test_degree_merge_is_idempotent(spark, scratch):
    table = f"{scratch}/degrees"
    degree_jobs.start_out_degrees(table, spark.createDataFrame([(1, 2), (5, 1)], "id bigint, degree bigint"))

    def merge(rows, name):
        lines = spark.createDataFrame(rows, "file_name string, line_no bigint, src bigint")
        return sorted(tuple(r) for r in degree_jobs.merge_out_degrees(table, lines, name).collect())

    lines = [("a", 1, 1), ("a", 2, 1), ("a", 2, 1), ("b", 1, 7), ("b", 2, None)]
    assert merge(lines, "first") == merge(lines, "first") == merge(lines, "again") == [(1, 4), (5, 1), (7, 1)]
    assert merge([("c", 1, 5), *lines], "more") == [(1, 4), (5, 2), (7, 1)]
    # A merge that lost its marker while it was committed counts for nothing and can be repeated.
    (attempt,) = (p for p in os.listdir(f"{table}/merged/more") if p.startswith("attempt="))
    os.rename(f"{table}/merged/more/{attempt}/_SUCCESS", f"{scratch}/marker")
    assert merge([], "nothing") == [(1, 4), (5, 1), (7, 1)]
    assert merge([("c", 1, 5)], "more") == [(1, 4), (5, 2), (7, 1)]


def test_files_with_old_times_are_read(spark, scratch):
    """A file whose time is ten days before the newest one seen is no less new."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    day = 24 * 60
    deliver(spark, landing, "d1", [("a.csv", 1, "1,2")], 20 * day)
    run_feed_ingest(spark, landing, out, ckpt)
    deliver(spark, landing, "d2", [("b.csv", 1, "3,4")], 10 * day)
    deliver(spark, landing, "d3", [("c.csv", 1, "5,6")], 21 * day)
    run_feed_ingest(spark, landing, out, ckpt)
    assert sorted(r.file_name for r in ingested_edges(spark, out).collect()) == ["a.csv", "b.csv", "c.csv"]


def test_unfinished_attempts_are_not_read(spark, scratch):
    """A stop while a job commits leaves files without the marker of a finished attempt."""
    out = f"{scratch}/out"
    batch = spark.createDataFrame([("a.csv", 1, T0, "4,5")], SCHEMA)
    FeedBatchWriter(out)(batch, 0)
    attempt = next(p for p in os.listdir(f"{out}/edges/batch_id=0") if p.startswith("attempt="))
    os.rename(f"{out}/edges/batch_id=0/{attempt}/_SUCCESS", f"{scratch}/marker")
    assert ingested_edges(spark, out).count() == 0
    FeedBatchWriter(out)(batch, 0)
    assert ingested_edges(spark, out).count() == 1


def test_an_earlier_arrival_in_a_later_batch_counts(spark, scratch):
    """The row takes the earlier arrival; the degrees count the line once."""
    out = f"{scratch}/out"
    # Made-up lines: an edge, an invalid one, and an edge of a file without a date.
    lines = [("dt=2026-03-01/a.csv", 1, "4,5"), ("dt=2026-03-01/a.csv", 2, "x"), ("b.csv", 1, "4,6")]
    writer = FeedBatchWriter(out)
    for batch_id, minutes in enumerate((30, 10, 20)):
        at = T0 + dt.timedelta(minutes=minutes)
        writer(spark.createDataFrame([(f, n, at, line) for f, n, line in lines], SCHEMA), batch_id)
    earliest = T0 + dt.timedelta(minutes=10)
    edges = sorted((r.file_name, r.arrived_at, r.src, r.dst) for r in ingested_edges(spark, out).collect())
    assert edges == [("b.csv", earliest, 4, 6), ("dt=2026-03-01/a.csv", earliest, 4, 5)]
    assert [(r.line, r.arrived_at) for r in quarantined_lines(spark, out).collect()] == [("x", earliest)]
    assert [tuple(r) for r in streamed_degree_distribution(spark, out).collect()] == [(2, 1)]


def test_the_earliest_arrival_decides_whether_a_line_is_an_edge(spark, scratch):
    """Whichever batch brings it: a line is an edge or in quarantine, never both."""
    # Made-up deliveries of two lines, each valid at one time and invalid at another.
    early = [("a.csv", 1, T0, "broken"), ("a.csv", 2, T0, "7,8")]
    late = [("a.csv", 1, T0 + dt.timedelta(hours=1), "4,5"), ("a.csv", 2, T0 + dt.timedelta(hours=1), "broken")]
    for i, order in enumerate(([late, early], [early, late], [early + late])):
        out = f"{scratch}/out{i}"
        for batch_id, rows in enumerate(order):
            FeedBatchWriter(out)(spark.createDataFrame(rows, SCHEMA), batch_id)
        assert [(r.line_no, r.arrived_at, r.src, r.dst) for r in ingested_edges(spark, out).collect()] == [(2, T0, 7, 8)]
        assert [(r.line_no, r.arrived_at, r.line) for r in quarantined_lines(spark, out).collect()] == [(1, T0, "broken")]
        assert [tuple(r) for r in streamed_degree_distribution(spark, out).collect()] == [(1, 1)]


def test_components_merge_across_batches(spark, scratch):
    """In any order of arrival, with a batch that is replayed after it lost its marker."""
    lines = ["5,6", "9", "8,7,7", "7,6", "20,21", "21,20,21", "3,8", "9,9", "30,20"]
    expected = [(v, 3) for v in (3, 5, 6, 7, 8)] + [(9, 9), (20, 20), (21, 20), (30, 20)]
    for i, batches in enumerate(([lines[:3], lines[3:5], lines[5:]], [lines[6:], lines[:6][::-1]])):
        out = f"{scratch}/out{i}"
        for batch_id, held in enumerate(batches):
            rows = spark.createDataFrame([("f", n, line) for n, line in enumerate(held)], "file_name string, line_no bigint, line string")
            ComponentBatchWriter(out)(rows, batch_id)
        (attempt,) = (p for p in os.listdir(f"{out}/batch_id={batch_id}") if p.startswith("attempt="))
        os.rename(f"{out}/batch_id={batch_id}/{attempt}/_SUCCESS", f"{scratch}/marker{i}")
        ComponentBatchWriter(out)(rows, batch_id)
        assert sorted(tuple(r) for r in streamed_components(spark, out).collect()) == expected
