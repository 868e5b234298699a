"""Exact deduplication by merging sorted runs of text digests in a tree.

Each input partition is one run: its digests, sorted, with the smallest document of each.
In every round up to ``FAN_IN`` neighbouring runs exchange their rows by digest and are
merged into one, keeping the smallest identifier and the number of copies. A run holds a
digest once, so a text with any number of copies brings at most ``FAN_IN`` rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import text_or_empty, without
from edgewise.session import new_work_dir, write_once

# Runs merged into one in a round, as a power of two.
FAN_IN_BITS = 4

_KEY = ["digest", "check", "n_bytes"]


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, run, digest, check, n_bytes)`` of each document's normalized text. A
    second hash and the length verify that equal digests stand for equal texts."""
    texts = docs.select(docs[id_col].alias("doc_id"), normalized(docs[text_col]).alias("text"))
    return texts.select(
        "doc_id",
        F.spark_partition_id().alias("run"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text").alias("check"),
        F.octet_length("text").alias("n_bytes"),
    )


def merge_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    """Merge ``(run, digest, check, n_bytes, first, copies)`` until one run is left. The
    smallest of a struct is kept by sort-based aggregation, which sorts each run before the
    exchange and merges the sorted runs after it."""
    while True:
        runs = runs.groupBy(F.shiftright("run", FAN_IN_BITS).alias("run"), *_KEY).agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        n_runs = -(-n_runs // 2**FAN_IN_BITS)
        if n_runs <= 1:
            return runs


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, digest)`` for each document: the smallest id among
    the documents of equal normalized text, how many there are, and the text's SHA-256.

    Null and empty texts are equal to each other. A null id is larger than any other, so it
    is kept only where no copy has an id. Repeated rows count as copies of each other. An
    empty table gives an empty result; other columns are not read."""
    spark = docs.sparkSession
    written = write_once(digests(docs, id_col, text_col), new_work_dir(spark, "digests"))
    rows = spark.read.parquet(written)
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("keep_id"))
    runs = rows.select("run", *_KEY, first.alias("first"), F.lit(1).cast("long").alias("copies"))
    groups = merge_runs(runs, n_runs).where(F.col("copies") > 1)
    groups = groups.select(*_KEY, F.col("first.keep_id").alias("keep_id"), "copies")
    alone = F.col("copies").isNull()
    return rows.join(groups, on=_KEY, how="left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        "digest",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents of which an equal text with a smaller id is kept. All
    columns are returned unchanged. Rows that share an id share its fate, so a row that
    repeats a kept one stays; rows without an id stay."""
    found = find_copies(docs, id_col, text_col)
    return without(docs, found.where(F.col("doc_id") != F.col("keep_id")).select("doc_id"), id_col)
