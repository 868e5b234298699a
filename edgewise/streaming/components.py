"""Connected components kept up to date while adjacency files arrive.

A vertex joins a group when it is first seen, and keeps it. Each micro-batch looks up the groups
of the vertices it names, finds what its edges connect, and appends two kinds of rows
``(id, group, joined)``: a new vertex with its group, and a known group with the one that it now
belongs to (``joined``). What a batch writes therefore depends on the batch alone, not on the
size of the graph. Groups are named after their smallest vertex, so the smallest name among
joined groups is the smallest vertex of the component.

A batch is written once, under its number. If it is replayed after a stop, what it finds of its own
rows changes nothing, and rows may repeat what is known: the order and the grouping of lines do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.components import connected_components
from edgewise.operators.graph import to_edges
from edgewise.session import finished_parts, new_work_dir, write_once
from edgewise.sources.stage import stage
from edgewise.sources.text import parse_adjacency

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
GROUPS_SCHEMA = "id BIGINT, group BIGINT, joined BOOLEAN"


def _stored(spark: SparkSession, output_dir: str) -> DataFrame:
    paths = finished_parts(spark, output_dir)
    return spark.read.schema(GROUPS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], GROUPS_SCHEMA)


class ComponentBatchWriter:
    """The ``foreachBatch`` function of the components stream."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = new_work_dir(spark, "component-batch")
        adjacency = stage(parse_adjacency(batch), f"{folder}/adjacency")
        edges = to_edges(adjacency).distinct()
        named = adjacency.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct()
        members = _stored(spark, self.output_dir).where(~F.col("joined")).groupBy("id").agg(F.min("group").alias("known"))
        named = stage(named.join(members, "id", "left").select("id", "known", F.coalesce("known", "id").alias("name")), f"{folder}/named")

        def names(end: str) -> DataFrame:
            return named.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name"))

        links = edges.join(names("src"), "src").join(names("dst"), "dst")
        links = links.select(F.col("src_name").alias("src"), F.col("dst_name").alias("dst"))
        groups = connected_components(links, named.select(F.col("name").alias("id")), state_dir=f"{folder}/groups")
        groups = stage(groups.select(F.col("id").alias("name"), F.col("component").alias("group")), f"{folder}/group_of")
        new = named.where(F.col("known").isNull()).join(groups, "name").select("id", "group", F.lit(False).alias("joined"))
        known = named.where(F.col("known").isNotNull()).select("name").distinct().join(groups, "name")
        joined = known.where(F.col("name") != F.col("group")).select(F.col("name").alias("id"), "group", F.lit(True).alias("joined"))
        write_once(new.unionByName(joined), f"{self.output_dir}/batch_id={batch_id}")


def run_component_stream(
    spark: SparkSession, landing_path: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 100
) -> None:
    """Process every Parquet file of adjacency lines ``(file_name, line_no, line)`` present now, then
    return. Rerunning with the same checkpoint continues after the last committed batch."""
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .parquet(landing_path)
    )
    query = (
        stream.writeStream.foreachBatch(ComponentBatchWriter(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_components(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(id, component)``: every vertex seen so far with the smallest id of its component."""
    rows = _stored(spark, output_dir)
    members = rows.where(~F.col("joined")).groupBy("id").agg(F.min("group").alias("group"))
    joined = rows.where("joined").select(F.col("id").alias("src"), F.col("group").alias("dst"))
    groups = connected_components(joined, rows.select(F.col("group").alias("id")))
    return members.join(groups.withColumnRenamed("id", "group"), "group").select("id", "component")
