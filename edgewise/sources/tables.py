"""Catalog tables stored as comma-separated text, for the table-based degree job.

``LOAD DATA`` does not accept Spark's ``USING csv`` tables, so a load is a parse
followed by an overwrite. Inserts match columns by position, as SQL ``INSERT`` does.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from edgewise.sources.text import parse_edges

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")
_TYPE = re.compile(r"^[A-Za-z]+(\([0-9, ]+\))?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def recreate_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], location: str | None = None) -> None:
    """Drop table ``name`` if it exists and create it empty, stored as comma-separated
    text with the given ``(column, type)`` list.

    Without ``location`` the table is managed and lives in the warehouse folder. A
    ``location`` (a fresh folder) makes it an external table there; use that when the
    catalog does not outlive the session, since a managed table's leftover folder would
    block its re-creation."""
    _check_name(name)
    for col, typ in columns:
        if not _NAME.match(col) or not _TYPE.match(typ):
            raise ValueError(f"invalid column {col!r} {typ!r}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    where = ""
    if location is not None:
        if "'" in location:
            raise ValueError(f"invalid table location {location!r}")
        where = f" LOCATION '{location}'"
    spark.sql(f"CREATE TABLE {name} ({cols}) USING csv{where}")


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the contents of table ``name`` with ``df``, matching columns by position,
    and return a scan of the table."""
    df.write.insertInto(_check_name(name), overwrite=True)
    return df.sparkSession.table(name)


def load_table_from_lines(lines: DataFrame, name: str, line_col: str = "line") -> DataFrame:
    """Replace the contents of edge table ``name`` with edge lines parsed leniently (a bad
    or missing field becomes null, every line gives one row) and return a scan of it."""
    return overwrite_table(parse_edges(lines, strict=False, line_col=line_col), name)
