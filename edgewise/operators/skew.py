"""Splitting hot keys in equi-joins.

A hub vertex or a dense matrix column can hold a large share of a join's work under one
key, so one task would do all of it. A key is hot when it holds more than an even task's
share: more than ``1 / tasks`` of all rows, or of all matching pairs. There are therefore
always fewer than ``tasks`` hot keys, which bounds the list that is sent to all executors.
A hot key's pairs are cut into a grid: its left rows are spread over some parts and its
right rows over others, and each cell of the grid is joined on its own. No cell then holds
much more than an even task's share, whichever side the rows are on.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tasks(df: DataFrame, tasks: int | None) -> int:
    return tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot(work: DataFrame, tasks: int) -> list[tuple[Row, int]]:
    """The rows of ``work`` whose ``work`` exceeds an even task's share, fewer than
    ``tasks`` by arithmetic, with how many such shares each holds (rounded up)."""
    work = work.persist()
    try:
        total = work.agg(F.sum("work")).first()[0] or 0.0
        found = work.where(F.col("work") * tasks > total).collect()
        return [(r, math.ceil(r.work * tasks / total)) for r in found]
    finally:
        work.unpersist()


def _rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("hot_key")).agg(F.count(F.lit(1)).cast("double").alias(name))


def _marks(df: DataFrame, key: str, rows: list[tuple], *names: str) -> DataFrame:
    fields = [T.StructField("hot_key", df.schema[key].dataType), *(T.StructField(n, T.IntegerType()) for n in names)]
    # Parsed from one literal, so that no round of a job that reuses it needs a Python worker.
    text = json.dumps([dict(zip(("hot_key", *names), row)) for row in rows])
    one = df.sparkSession.range(0, 1, 1, 1)
    return one.select(F.inline(F.from_json(F.lit(text), T.ArrayType(T.StructType(fields)))))


def hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame | None:
    """``(hot_key, salts)``: the keys holding more than ``1 / tasks`` of the rows of ``df``
    (default: the session's shuffle partitions) and how many salts to split each into; None
    when there is no such key."""
    hot = _hot(_rows_per_key(df, key, "work"), _tasks(df, tasks))
    return _marks(df, key, [(r.hot_key, salts) for r, salts in hot], "salts") if hot else None


def _mark(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    return df.join(F.broadcast(hot.withColumnRenamed("hot_key", key)), on=key, how="left")


def _part(by: list[str], parts: str) -> Column:
    return F.pmod(F.xxhash64(*map(F.col, by)), F.col(parts)).cast("int")


def spread(df: DataFrame, key: str, hot: DataFrame, by: list[str]) -> DataFrame:
    """Add ``salt``: for rows whose ``key`` is hot, a hash of ``by`` modulo the key's
    salt count; 0 for all other rows."""
    return _mark(df, key, hot).withColumn("salt", F.coalesce(_part(by, "salts"), F.lit(0))).drop("salts")


def replicate(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``salt``: rows whose ``key`` is hot are copied once per salt of the key;
    other rows get salt 0."""
    salts = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
    return _mark(df, key, hot).withColumn("salt", F.explode(salts)).drop("salts")


def salted_join(left: DataFrame, right: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Inner equi-join on ``key`` (a column of both sides) that splits hot keys: the rows
    of ``left.join(right, key)``.

    A key's work is its number of matching pairs, counted beforehand on both sides. When no
    key is hot it is a plain join."""
    tasks = _tasks(left, tasks)
    counts = _rows_per_key(left, key, "n_left").join(_rows_per_key(right, key, "n_right"), on="hot_key")
    grids = []
    for r, cells in _hot(counts.withColumn("work", F.col("n_left") * F.col("n_right")), tasks):
        # Parts of like size on both sides copy the fewest rows.
        rows = min(cells, max(1, round(math.sqrt(cells * r.n_left / r.n_right))))
        grids.append((r.hot_key, rows, math.ceil(cells / rows)))
    if not grids:
        return left.join(right, on=key)
    marks = _marks(left, key, grids, "grid_rows", "grid_columns")
    across = F.sequence(F.lit(0), F.coalesce("grid_columns", F.lit(1)) - 1)
    down = F.sequence(F.lit(0), F.coalesce("grid_rows", F.lit(1)) - 1)

    def placed(df: DataFrame, row: Column, column: Column) -> DataFrame:
        marked = _mark(df, key, marks)
        return marked.withColumn("grid_row", row).withColumn("grid_column", column).drop("grid_rows", "grid_columns")

    left_cells = placed(left, F.coalesce(_part(left.columns, "grid_rows"), F.lit(0)), F.explode(across))
    right_cells = placed(right, F.explode(down), F.coalesce(_part(right.columns, "grid_columns"), F.lit(0)))
    return left_cells.join(right_cells, on=[key, "grid_row", "grid_column"]).drop("grid_row", "grid_column")
