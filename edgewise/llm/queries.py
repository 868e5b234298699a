"""The operators applied to a folder of Parquet tables: each function takes
``(spark, root)`` and returns the operator's full result over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import exact_dedup, near_dedup, neighbors, packing, page_text, piece_codec, quality_rules, repeated_text, secret_scan, token_counts, toxicity
from edgewise.session import load_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
# The id that closes each packed document.
END_OF_DOCUMENT = 1


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text
    they decode to."""
    coded = piece_codec.encode(load_table(spark, root, "documents"), _tokenizer(PIECE_MODEL))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and SentencePiece tokens of each document, and whether it exceeds the context."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    # Each row is counted by itself, also where rows share an id or have none.
    row = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id", n_bytes)
    docs = load_table(spark, root, "documents").select(row.alias("counted"), "text")
    counts = token_counts.token_counts(docs, _tokenizer(PIECE_MODEL), id_col="counted")
    return counts.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of the documents with its text stays."""
    found = exact_dedup.find_copies(load_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    groups = near_dedup.near_duplicate_groups(load_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each document's pieces and their places in sequences of the context's length."""
    return pack_documents(load_table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, _tokenizer(WORD_TOKENIZER), CONTEXT_TOKENS, END_OF_DOCUMENT)
    return packing.pack(pieces, CONTEXT_TOKENS)


# The labelled categories, in the order in which the chain predicts them.
CATEGORIES = ("quality", "toxic")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being of good quality and of being toxic, and whether
    it is rejected as toxic."""
    docs = load_table(spark, root, "documents")
    return toxicity.classify(docs, toxicity.train(docs, load_table(spark, root, "labels"), CATEGORIES))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every secret candidate in the documents with the forest's judgement."""
    return secret_scan.scan(load_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbors.nearest(load_table(spark, root, "embeddings"), lambda vec_id: vec_id % 100 == 0)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    texts = page_text.main_text(load_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and the digest of the rest."""
    cut = repeated_text.remove_repeats(load_table(spark, root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in each document, and whether it stays."""
    judged = quality_rules.judge(load_table(spark, root, "documents"), load_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
