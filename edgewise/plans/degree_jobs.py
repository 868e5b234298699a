"""Out-degree distribution jobs over edge text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.degrees import degree_histogram, out_degrees
from edgewise.session import complete_attempt, finished_parts, write_once
from edgewise.sources.tables import load_table_from_lines, overwrite_table, recreate_table
from edgewise.sources.text import parse_edges, write_counts

EDGE_TABLE_COLUMNS = [("src", "BIGINT"), ("dst", "BIGINT")]
DEGREE_TABLE_COLUMNS = [("src", "BIGINT"), ("degree", "BIGINT")]
HISTOGRAM_TABLE_COLUMNS = [("degree", "BIGINT"), ("num_vertices", "BIGINT")]


def degree_distribution_job(lines: DataFrame, output_path: str, strict: bool = True) -> DataFrame:
    """Parse edge lines, count out-degrees, count vertices per degree, and write text.

    Strict: any invalid line fails the job before anything is written; output lines are
    ``degree<TAB>num_vertices``. Lenient: bad fields become null, null sources form one
    group of degree 0, and lines are ``degree,num_vertices``. Lines are sorted by degree
    and an existing output folder is refused. Returns the written histogram, read back."""
    edges = parse_edges(lines, strict=strict)
    histogram = degree_histogram(out_degrees(edges))
    style = "tab" if strict else "comma"
    write_counts(histogram, output_path, style, "degree", "num_vertices")
    sep = "\t" if strict else ","
    written = lines.sparkSession.read.text(output_path)
    parts = F.split(F.col("value"), sep)
    return written.select(
        parts.getItem(0).cast("bigint").alias("degree"), parts.getItem(1).cast("bigint").alias("num_vertices")
    )


def degree_distribution_tables(
    spark: SparkSession,
    lines: DataFrame,
    edges_table: str = "edges",
    degrees_table: str = "degrees",
    histogram_table: str = "histogram",
    location: str | None = None,
) -> DataFrame:
    """Table-based out-degree job; safe to rerun.

    Drops and recreates three comma-separated text tables, loads the edge table from
    ``lines`` leniently, overwrites the degree table from the edge table and the
    histogram table from the degree table (columns matched by position), and returns the
    histogram by scanning its table. Each step reads the previous table back. With
    ``location``, the tables are external tables in subfolders of it."""

    def where(name: str) -> str | None:
        return None if location is None else f"{location.rstrip('/')}/{name}"

    recreate_table(spark, edges_table, EDGE_TABLE_COLUMNS, where(edges_table))
    recreate_table(spark, degrees_table, DEGREE_TABLE_COLUMNS, where(degrees_table))
    recreate_table(spark, histogram_table, HISTOGRAM_TABLE_COLUMNS, where(histogram_table))
    edges = load_table_from_lines(lines, edges_table)
    degrees = overwrite_table(out_degrees(edges).select("id", "degree"), degrees_table)
    return overwrite_table(degree_histogram(degrees), histogram_table).select("degree", "num_vertices")


def merge_out_degrees(path: str, lines: DataFrame, name: str) -> DataFrame:
    """Merge newly landed edge ``lines(file_name, line_no, src)`` into the degree table at ``path``
    and return the table ``(id, degree)``: known sources get their lines added, new ones are
    inserted, others stay.

    The table is its ``start`` (see :func:`start_out_degrees`) and the lines merged since, each
    kept once. Lines merged before are left out, so merging a batch again changes nothing, and
    neither does a restart under the same ``name``."""
    spark = lines.sparkSession
    merged = f"{path}/merged"
    schema = "file_name string, line_no bigint, src bigint"

    def stored() -> DataFrame:
        paths = finished_parts(spark, merged)
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    key = ["file_name", "line_no"]
    new = lines.where(F.col("src").isNotNull()).select(*key, "src").dropDuplicates(key)
    write_once(new.join(stored(), key, "left_anti"), f"{merged}/{name}")
    start = spark.read.parquet(complete_attempt(spark, f"{path}/start"))
    return start.unionByName(out_degrees(stored())).groupBy("id").agg(F.sum("degree").alias("degree"))


def start_out_degrees(path: str, degrees: DataFrame) -> None:
    """Start a degree table at ``path`` from ``(id, degree)`` rows."""
    write_once(degrees.select("id", F.col("degree").cast("bigint").alias("degree")), f"{path}/start")
