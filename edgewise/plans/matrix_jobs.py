"""Sparse matrix product jobs over ``i,j,value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.matrix import partial_products, sum_cells
from edgewise.session import write_once
from edgewise.sources.text import matrix_lines, parse_matrix, parse_matrix_whitespace, write_matrix


def operands(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse matrix lines tagged with ``operand`` into the left and right operands."""
    cells = parse_matrix(lines, keep=("operand",))
    left = cells.where(F.col("operand") == "left").select("i", "j", "value")
    right = cells.where(F.col("operand") == "right").select("i", "j", "value")
    return left, right


def matrix_multiply_job(lines: DataFrame, output_path: str) -> DataFrame:
    """Multiply the left and right operands of ``lines`` and write ``((i,j),value)``
    lines in row-major order. Returns the product read back from the written text."""
    left, right = operands(lines)
    product = sum_cells(partial_products(left, right).select("i", "j", "value"))
    write_matrix(product, output_path, "tuple")
    text = lines.sparkSession.read.text(output_path)
    m = F.regexp_extract
    return text.select(
        m("value", r"^\(\(([-0-9]+),", 1).cast("bigint").alias("i"),
        m("value", r"^\(\([-0-9]+,([-0-9]+)\)", 1).cast("bigint").alias("j"),
        m("value", r"\),([^)]+)\)$", 1).cast("double").alias("value"),
    )


def matrix_multiply_staged_job(lines: DataFrame, staging_path: str, output_path: str) -> DataFrame:
    """Two-stage product. Stage one writes every partial product as an ``i j<TAB>value``
    line (text that reads back to the same double) to ``staging_path``; stage two reads
    that folder back, sums per cell and writes ``i j<TAB>value`` lines in row-major order
    to ``output_path``. Stage one goes to an ``attempt=<id>`` subfolder of
    ``staging_path``; a finished attempt is reused, so a stopped job resumes without
    recomputing it. Returns the product read back from ``output_path``."""
    spark = lines.sparkSession
    left, right = operands(lines)
    partial = partial_products(left, right).select("i", "j", "value")
    # Returns the finished stage-one folder without recomputing it when there is one.
    stage_one = write_once(matrix_lines(partial, "space_tab", value_text="exact").select("line"), staging_path, fmt="text")
    staged = parse_matrix_whitespace(spark.read.text(stage_one).withColumnRenamed("value", "line"))
    write_matrix(sum_cells(staged), output_path, "space_tab")
    return parse_matrix_whitespace(spark.read.text(output_path).withColumnRenamed("value", "line"))
