"""Durable intermediates: save a result and continue from the saved copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgewise.session import shuffles_removed


def stage(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame that reads it back.

    Later steps start from the written copy rather than recomputing the lineage, and a
    restarted job can pick it up. Parquet keeps nulls, repeated rows and 64-bit ids."""
    with shuffles_removed(df.sparkSession):
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
