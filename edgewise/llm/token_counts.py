"""Token counts of whole texts without keeping the tokens.

A text is the sum of its words (:func:`edgewise.llm.piece_codec.words_of`), so the pieces of
a word are counted once and multiplied. Two groups of words are treated apart:

* the corpus' most frequent words, at most ``COMMON_WORDS`` of at most
  ``COMMON_WORD_BYTES`` bytes. Their counts are sent to every task, which adds them up for
  each text on the spot;
* all other words. They leave the task as ``(doc_id, word, times)`` and are brought together
  by word. Each distinct word is counted there once and joined to its rows, and the products
  are summed by document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts
from edgewise.llm.piece_codec import words_of

COMMON_WORDS = 400_000
COMMON_WORD_BYTES = 64
# Words a task counts before it hands them on.
_HELD_WORDS = 500_000


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_pieces(model: bytes, words: list[str]) -> list[int]:
    """Pieces of each word with its opening space. The library gives the empty text no
    opening space, so the empty word, which is that space alone, counts one."""
    return [len(ids) or 1 for ids in _library(model).encode(words, num_threads=1)]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task's texts with how often they occur, without those met only once."""
    held: Counter[str] = Counter()

    def hand_on() -> pa.RecordBatch:
        rows = [(w, n) for w, n in held.items() if n > 1 and len(w) <= COMMON_WORD_BYTES]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "times"]
        )

    for _, texts in parts(batches):
        for text in texts:
            held.update(words_of(text))
        if len(held) > _HELD_WORDS:
            yield hand_on()
    yield hand_on()


def common_words(texts: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """``(word, times)``: about the most frequent words of all texts, at most ``most``."""
    counted = texts.select("text").mapInArrow(_frequent, "word string, times long")
    total = counted.groupBy("word").agg(F.sum("times").alias("times"))
    return total.where(F.octet_length("word") <= COMMON_WORD_BYTES).orderBy(F.desc("times"), "word").limit(most)


def _split(common, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with the pieces of its common words (word null), and a row for
    each other word of it with how often it occurs."""
    known = common.value
    for batch, texts in parts(batches):
        which: list[int] = []
        words: list[str | None] = []
        times: list[int] = []
        for i, text in enumerate(texts):
            pieces = 0
            others = []
            for word in words_of(text):
                n = known.get(word)
                if n is None:
                    others.append(word)
                else:
                    pieces += n
            rare = Counter(others)
            which.extend([i] * (1 + len(rare)))
            words.append(None), times.append(pieces)
            words.extend(rare), times.extend(rare.values())
        ids = batch.column(0).take(pa.array(which, pa.int32()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.string()), pa.array(times, pa.int64())], ["doc_id", "word", "times"])


def _weigh(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by word: count the pieces of each distinct word once and multiply."""
    last: tuple[str | None, int] = (None, 0)
    for batch in batches:
        words = batch.column(1).to_pylist()
        runs = [w for w, previous in zip(words, [last[0], *words]) if w != previous]
        pieces = iter(count_pieces(model, runs) if runs else [])
        out = []
        for word, times in zip(words, batch.column(2).to_pylist()):
            if word != last[0]:
                last = word, next(pieces)
            out.append(times * last[1])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.int64())], ["doc_id", "n_tokens"])


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON_WORDS
) -> DataFrame:
    """``(doc_id, n_tokens)`` for each document: the ids that the SentencePiece model at
    ``model_path`` gives its whole text, without begin and end ids.

    A null text counts as empty and has no tokens. Rows that share a ``doc_id`` (null is a
    value like any other) are one document and their tokens are added. An empty table gives
    an empty result; other columns of ``docs`` are not read."""
    spark: SparkSession = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    with open(model_path, "rb") as f:
        model = f.read()
    frequent = [row.word for row in common_words(texts, common).select("word").toLocalIterator()]
    known = spark.sparkContext.broadcast(dict(zip(frequent, count_pieces(model, frequent) if frequent else [])))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(partial(_split, known), f"doc_id {id_type}, word string, times long")
    common_part = counted.where(F.col("word").isNull()).select("doc_id", F.col("times").alias("n_tokens"))
    rare = counted.where(F.col("word").isNotNull())
    by_word = rare.repartition(F.col("word")).sortWithinPartitions("word")
    weighed = by_word.mapInArrow(partial(_weigh, model), f"doc_id {id_type}, n_tokens long")
    return common_part.unionByName(weighed).groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
