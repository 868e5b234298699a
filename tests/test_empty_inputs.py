"""Operators on empty inputs return empty results instead of failing."""
from edgewise.streaming import ingested_edges, quarantined_lines, run_feed_ingest
from edgewise.streaming.feed import streamed_degree_distribution


def test_ingest_with_no_landing_files(spark, scratch):
    landing = f"{scratch}/landing"
    spark.createDataFrame([], "file_name string, line_no bigint, arrived_at timestamp, line string").write.parquet(landing)
    run_feed_ingest(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    assert ingested_edges(spark, f"{scratch}/out").count() == 0
    assert quarantined_lines(spark, f"{scratch}/out").count() == 0
    assert streamed_degree_distribution(spark, f"{scratch}/out").count() == 0
