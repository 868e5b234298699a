"""Spelling variants: words that differ by one letter, joined to their most frequent form.

Words are arranged by how often they use each group of letters: first their length, then the
counts of one group after the other. Words with the same first counts are a branch of a trie,
so a range of words in this order is a piece of it. One inserted letter raises one count
besides the length, a deleted one lowers one, and a replaced one does both at most. A search
therefore goes down the trie depth first with one surplus and one deficit to spend on each
word, and leaves a branch where a word has spent more. What the leaves hold is compared
letter by letter.

The ordered words are cut into ranges of bounded size. Each word is sent to the ranges that it can
reach and that do not lie wholly before it, so every pair is found once, from its earlier word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts
from edgewise.session import new_work_dir, write_once

MIN_LETTERS = 6
MIN_TIMES = 5
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
# Words of a range, about; there are never more ranges than the second number.
RANGE_WORDS = 20_000
MAX_RANGES = 4096
# Branches with at most so many words are compared at once.
LEAF_WORDS = 24

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Letters counted apart, frequent ones first; all others share the last group.
_GROUPS = "enairtosldhucmgpbfvkwyzjxq"
_GROUP_OF = np.full(256, len(_GROUPS), np.uint8)
_GROUP_OF[[ord(c) for c in _GROUPS]] = range(len(_GROUPS))
# Different letters that a task holds before it hands its counts on.
_HELD_LETTERS = 4_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def hand_on() -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for _, texts in parts(batches):
        for text in texts:
            held.update(w for w in _WORD.findall(text.translate(_LOWER)) if len(w) >= MIN_LETTERS)
        if sum(map(len, held)) > _HELD_LETTERS:
            yield hand_on()
    yield hand_on()


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters in the texts, A-Z in lower case, that have at least
    ``MIN_LETTERS`` letters and occur at least ``MIN_TIMES`` times."""
    counted = id_and_text(docs, id_col, text_col).select("text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TIMES)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word: its length, then its letters in each group, both up to 255."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = _GROUP_OF[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    width = len(_GROUPS) + 1
    cells = np.repeat(np.arange(len(words)) * width, lengths) + letters
    counts = np.bincount(cells, minlength=len(words) * width).reshape(len(words), width)
    return np.minimum(np.column_stack([lengths, counts]), 255).astype(np.uint8)


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = letter_counts(batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(bytes, counts), pa.binary())], ["word", "n", "counts"])


def _spend(plus: np.ndarray, minus: np.ndarray, difference: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return plus + np.maximum(difference, 0), minus + np.maximum(-difference, 0)


def _reached(first: bytes, last: bytes, counts: np.ndarray) -> np.ndarray:
    """Which words can reach the range from ``first`` to ``last``: these share their opening counts,
    and the next one lies between theirs."""
    shared = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
    known = counts[:, : shared + 1].astype(np.int16)
    low = np.frombuffer(first, np.uint8)[: shared + 1].astype(np.int16)
    high = np.frombuffer(last, np.uint8)[: shared + 1].astype(np.int16)
    over, under = np.maximum(low - known, 0), np.maximum(known - high, 0)
    # The length is the sum of the groups and pays for itself.
    within = (over[:, 1:].sum(1) <= 1) & (under[:, 1:].sum(1) <= 1)
    return np.flatnonzero(within & (over[:, 0] <= 1) & (under[:, 0] <= 1))


def _send(ranges: list[tuple[int, bytes, bytes]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for every range that may hold a later word near it."""
    for batch in batches:
        keys = batch.column(2).to_pylist()
        counts = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1)
        for number, first, last in ranges:
            near = [i for i in _reached(first, last, counts).tolist() if keys[i] <= last]
            if near:
                sent = batch.take(pa.array(near, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(near), pa.int64()), *sent.columns], ["range", "word", "n", "counts"])


def candidates(words: np.ndarray, queries: np.ndarray, after: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of the trie that the sorted rows ``words`` of :func:`letter_counts` form:
    pairs ``(query, word)`` whose counts allow one changed letter, with the word at ``after[query]``
    or later."""
    words, queries = words.astype(np.int16), queries.astype(np.int16)
    depth_end = words.shape[1]
    everyone = np.arange(len(queries))
    nothing = np.zeros(len(queries), np.int16)
    branches = [(0, len(words), 0, everyone, nothing, nothing)]
    while branches:
        start, end, depth, who, plus, minus = branches.pop()
        if end - start <= LEAF_WORDS or depth == depth_end:
            for at in range(start, end, LEAF_WORDS):
                leaf = words[at : min(end, at + LEAF_WORDS), None, depth:]
                gap = leaf - queries[who, depth:]
                over, under = np.maximum(gap, 0), np.maximum(-gap, 0)
                if depth == 0:  # the length is no letter
                    over, under = over[..., 1:], under[..., 1:]
                fits = (over.sum(-1) + plus <= 1) & (under.sum(-1) + minus <= 1)
                word, query = np.nonzero(fits)
                word, query = word + at, who[query]
                later = word >= after[query]
                yield query[later], word[later]
            continue
        column = words[start:end, depth]
        cuts = [start, *(np.flatnonzero(column[1:] != column[:-1]) + start + 1).tolist(), end]
        own = queries[who, depth]
        for a, b in zip(cuts, cuts[1:]):
            gap = words[a, depth] - own
            if depth:
                more, less = _spend(plus, minus, gap)
                stay = (more <= 1) & (less <= 1)
            else:
                more, less, stay = plus, minus, np.abs(gap) <= 1
            stay &= after[who] < b
            if stay.any():
                branches.append((a, b, depth + 1, who[stay], more[stay], less[stay]))


def differ_by_one(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced makes one word of the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _search(held: pa.Table, sent: pa.Table) -> pa.Table:
    """All pairs of a word of a range with an earlier word sent there."""
    held, sent = (t.sort_by([("counts", "ascending"), ("word", "ascending")]) for t in (held, sent))
    words, queries = held.column("word").to_pylist(), sent.column("word").to_pylist()
    found: list[tuple[int, int]] = []
    if words and queries:
        keys, asked = (list(zip(t.column("counts").to_pylist(), t.column("word").to_pylist())) for t in (held, sent))
        after = np.zeros(len(asked), np.int64)
        at = 0
        for i, key in enumerate(asked):
            while at < len(keys) and keys[at] <= key:
                at += 1
            after[i] = at
        rows = [np.frombuffer(b"".join(k for k, _ in x), np.uint8).reshape(len(x), -1) for x in (keys, asked)]
        for query, word in candidates(*rows, after):
            found += [(q, w) for q, w in zip(query.tolist(), word.tolist()) if differ_by_one(queries[q], words[w])]
    of_queries, of_words = (pa.array(i, pa.int64()) for i in (zip(*found) if found else ((), ())))
    ends = [sent.select(["word", "n"]).take(of_queries), held.select(["word", "n"]).take(of_words)]
    return pa.table([c for t in ends for c in t.columns], names=["a", "a_n", "b", "b_n"])


def near_words(words: DataFrame, range_words: int = RANGE_WORDS, folder: str | None = None) -> DataFrame:
    """``(a, a_n, b, b_n)``: every pair of words of ``words(word, n)`` that differ by one letter,
    once."""
    spark = words.sparkSession
    folder = folder or new_work_dir(spark, "near-words")
    arranged = words.select("word", "n").mapInArrow(_arrange, "word string, n long, counts binary")
    ranges = max(1, min(MAX_RANGES, math.ceil(words.count() / range_words)))
    ordered = arranged.repartitionByRange(ranges, "counts", "word").withColumn("range", F.spark_partition_id().cast("long"))
    ordered = spark.read.parquet(write_once(ordered, f"{folder}/ordered"))
    # At most MAX_RANGES rows.
    bounds = ordered.groupBy("range").agg(F.min("counts").alias("first"), F.max("counts").alias("last")).collect()
    bounds = [(b["range"], bytes(b["first"]), bytes(b["last"])) for b in bounds]
    sent = ordered.select("word", "n", "counts").mapInArrow(partial(_send, bounds), "range long, word string, n long, counts binary")
    pairs = ordered.groupBy("range").cogroup(sent.groupBy("range"))
    return pairs.applyInArrow(lambda held, more: _search(held, more), "a string, a_n long, b string, b_n long")


def _roots(forms: DataFrame, steps: int, folder: str) -> DataFrame:
    """``(word, root)``: where ``forms(word, form)`` lead in at most ``steps`` steps."""
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    done = 1
    while done < steps:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        done *= 2
        roots = spark.read.parquet(write_once(roots, f"{folder}/roots={done}"))
    return roots


def group_variants(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ratio: int = FORM_RATIO, range_words: int = RANGE_WORDS
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of :func:`word_counts`.

    ``form`` is the most frequent of the ``n_near`` words that differ from it by one letter (the
    first in code-point order if several are), if it occurs at least ``ratio`` times as often; else
    null. ``root`` is where the forms lead in the end: the word itself if it has none. Null and
    empty texts have no words, repeated rows count each time, rows without an id count like others,
    and other columns are not read. An empty table gives an empty result."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "spelling")
    words = spark.read.parquet(write_once(word_counts(docs, id_col, text_col), f"{folder}/words"))
    pairs = near_words(words, range_words, folder)
    ends = F.explode(
        F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("times")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("times")),
        )
    )
    best = F.min(F.struct((-F.col("times")).alias("rank"), "near")).alias("best")
    near = pairs.select(ends.alias("end")).select("end.*").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    judged = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    judged = judged.select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    judged = spark.read.parquet(write_once(judged, f"{folder}/forms"))
    # Each step multiplies the frequency, so the chains are short.
    most = judged.agg(F.max("n")).first()[0] or 1
    steps = 1 + int(math.log(max(1, most / MIN_TIMES), ratio))
    roots = _roots(judged.where(F.col("form").isNotNull()), steps, folder)
    found = judged.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
