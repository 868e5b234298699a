"""Ingest landing edge files as a stream.

Landing files hold feed rows ``(file_name, line_no, arrived_at, line)``: the lines of
small ``src,dst`` text files with the file's relative name and arrival time. Files may
be delivered again later with identical lines, so a line is identified by
``(file_name, line_no)`` and only its earliest arrival counts.

The stream reads the landing folder with Spark's file source. Each micro-batch
(``foreachBatch``) keeps the earliest arrival of each of its lines and appends the valid ones,
parsed to ``src``/``dst``, to the edge table and the invalid ones, with the reason, to the
quarantine table. It reads nothing that earlier batches stored, so a batch costs the same
however much has been ingested. Readers take the earliest arrival of each line over both
tables together: it alone decides whether the line is an edge, in whatever order the
deliveries came.

Every output of batch ``N`` goes to a folder named after ``N``, written once into an
``attempt=<id>`` subfolder. A batch replayed after a crash (the checkpoint replays the same
files under the same id) keeps the outputs that were already complete and writes only the
missing ones; readers ignore unfinished attempts. Restarts lose and duplicate nothing, and
nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.parse import edge_fields, edge_reject_reason
from edgewise.operators.degrees import degree_distribution
from edgewise.session import finished_parts, write_once

FEED_SCHEMA = "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING"
KEY = ["file_name", "line_no"]
# Stored layout: <table>/batch_id=<n>/attempt=<id>/part-*.parquet.
SCHEMAS = {
    "edges": "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, src BIGINT, dst BIGINT",
    "quarantine": "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING, reason STRING",
}


def read_feed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Streaming DataFrame of feed rows from Parquet landing files, oldest files first."""
    stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        # A file moved here with its old time is read like any other.
        .option("maxFileAge", "36500d")
        .parquet(landing_path)
    )
    return stream.select("file_name", "line_no", "arrived_at", "line")


def _table(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


class FeedBatchWriter:
    """The ``foreachBatch`` function of the ingest stream (see the module docstring)."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*KEY).agg(F.min("arrived_at").alias("arrived_at"), F.min_by("line", "arrived_at").alias("line"))
        n, src, dst = edge_fields(F.col("line"))
        parsed = first.select("*", src.alias("src"), dst.alias("dst"), edge_reject_reason(n, src, dst).alias("reason")).persist()
        try:
            valid = F.col("reason").isNull()
            for name, rows in (
                ("edges", parsed.where(valid).select(*KEY, "arrived_at", "src", "dst")),
                ("quarantine", parsed.where(~valid).select(*KEY, "arrived_at", "line", "reason")),
            ):
                write_once(rows, f"{_table(self.output_dir, name)}/batch_id={batch_id}")
        finally:
            parsed.unpersist()


def run_feed_ingest(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
) -> None:
    """Process every landing file present now (``availableNow``), then return. Rerunning
    with the same checkpoint continues after the last committed batch."""
    stream = read_feed_stream(spark, landing_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(FeedBatchWriter(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"feed ingest failed: {query.exception()}")


def _earliest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line ingested so far as it first arrived, edges and invalid lines together."""

    def stored(name: str) -> DataFrame:
        paths = finished_parts(spark, _table(output_dir, name))
        return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])

    rows = stored("edges").unionByName(stored("quarantine"), allowMissingColumns=True)
    values = F.min_by(F.struct("src", "dst", "line", "reason"), "arrived_at").alias("first")
    return rows.groupBy(*KEY).agg(F.min("arrived_at").alias("arrived_at"), values).select(*KEY, "arrived_at", "first.*")


def ingested_edges(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(file_name, line_no, arrived_at, src, dst)``: the lines ingested so far that were valid
    when they first arrived."""
    return _earliest(spark, output_dir).where(F.col("reason").isNull()).drop("line", "reason")


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(file_name, line_no, arrived_at, line, reason)``: the lines ingested so far that were
    invalid when they first arrived."""
    return _earliest(spark, output_dir).where(F.col("reason").isNotNull()).drop("src", "dst")


def streamed_degree_distribution(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(degree, num_vertices)``: the out-degree distribution of the edges ingested so far."""
    return degree_distribution(ingested_edges(spark, output_dir))
