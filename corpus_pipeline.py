"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it left and
``root`` the folder of tables, and returns a DataFrame. All stages but the last return the
columns of ``docs``. :func:`run` writes each stage's result to the shared checkpoint folder and
reads it again for the next one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import exact_dedup, near_dedup, secret_scan, toxicity
from edgewise.llm.batches import without
from edgewise.llm.queries import CATEGORIES, pack_documents
from edgewise.session import load_table, new_work_dir, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the classifier chain rejects as toxic."""
    chain = toxicity.train(docs, load_table(spark, root, "labels"), CATEGORIES)
    return without(docs, toxicity.classify(docs, chain).where("rejected").select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group with close SimHash fingerprints."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the text."""
    redacted = secret_scan.redact(docs, secret_scan.scan(docs))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(n_chars))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; returns the packed pieces."""
    docs = load_table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_once(stage(spark, docs, root), f"{folder}/{name}"))
    return docs
