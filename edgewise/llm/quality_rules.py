"""Quality rules: hard limits on word counts and repetition, then an isolation forest.

Every text is measured by what such rules look at: length, length of its words, symbols,
repeated lines and passages, capitals and punctuation. The trees of the forest split
some texts labelled as good at random points of random measures. An unusual text is alone after
few splits, so short paths mark it. How short they may be is learned from the labels.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts
from edgewise.session import new_work_dir, write_once

# The forest is grown on at most this many labelled texts and its limit is set on as many others.
MAX_TRAINING_ROWS = 20_000
TREES = 200
# Rows that a tree isolates.
TREE_ROWS = 256
# A text fails with fewer words, or with a larger share of them in repeated windows (in percent).
MIN_WORDS = 10
MAX_REPEATED = 20
WINDOW = 5

_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_CAPITALS = np.zeros(256, bool)
_CAPITALS[list(string.ascii_uppercase.encode())] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(string.punctuation.encode())] = True


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text, how many of its words lie in a window of ``WINDOW`` words that it has twice."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text_of = np.repeat(np.arange(len(words)), sizes)
    n = len(text_of)
    if n < WINDOW:
        return np.zeros(len(words), np.int64)
    ids = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    # Number the windows exactly, adding a word at a time.
    windows = text_of
    for i in range(WINDOW):
        windows = pd.factorize(windows[: n - i] * (n + 1) + ids[i:])[0].astype(np.int64)
    whole = text_of[: len(windows)] == text_of[WINDOW - 1 :]
    twice = (np.bincount(windows[whole], minlength=n)[windows] > 1) & whole
    covered = np.zeros(n, bool)
    for i in range(WINDOW):
        covered[i : i + len(twice)] |= twice
    return np.bincount(text_of[covered], minlength=len(words))


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """The counts that the rules are about, for each text."""
    raw = [t.encode() for t in texts]
    words = [t.split() for t in raw]
    lines = [[line for line in t.split("\n") if line.strip(_SPACE)] for t in texts]
    characters = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([0, *map(len, raw)])

    def of_kind(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[characters])])[ends])

    columns = (
        [len(w) for w in words],
        [len(t) - sum(map(t.count, _SPACE)) for t in texts],
        [sum(map(t.count, _SYMBOLS)) for t in texts],
        [len(held) - len(set(held)) for held in lines],
        repeated_words(words),
        of_kind(_CAPITALS),
        of_kind(_MARKS),
    )
    return {name: np.asarray(column, np.int64) for name, column in zip(_COUNTS, columns)}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in parts(batches):
        counts = measure(texts)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.values())], ["doc_id", *counts])


def features(counts: pd.DataFrame) -> np.ndarray:
    """What the forest splits: length of the words, symbols for each word, and the shares of
    capitals and of all ASCII marks. Length and repetition have rules of their own."""
    words, chars = (counts[c].to_numpy(np.float64).clip(1) for c in ("n_words", "word_chars"))
    symbols = np.log1p(20 * counts["n_symbols"] / words)
    return np.column_stack([chars / words, symbols, counts["n_capitals"] / chars, counts["n_marks"] / chars])


# An inner node is (feature, threshold, below, above); a leaf is the length of its path.
Node = float | tuple[int, float, "Node", "Node"]


def _usual_depth(rows: int) -> float:
    """Mean path length of a failed search in a random tree of ``rows`` rows."""
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def _isolate(x: np.ndarray, depth: int, deepest: int, rng: np.random.Generator) -> Node:
    low, high = x.min(0), x.max(0)
    open_features = np.flatnonzero(high > low)
    if depth == deepest or not len(open_features):
        return depth + _usual_depth(len(x))
    feature = int(rng.choice(open_features))
    threshold = float(rng.uniform(low[feature], high[feature]))
    below = x[:, feature] <= threshold
    return feature, threshold, _isolate(x[below], depth + 1, deepest, rng), _isolate(x[~below], depth + 1, deepest, rng)


def _path_lengths(node: Node, x: np.ndarray) -> np.ndarray:
    if not isinstance(node, tuple):
        return np.full(len(x), node)
    feature, threshold, below, above = node
    low = x[:, feature] <= threshold
    out = np.empty(len(x))
    out[low], out[~low] = _path_lengths(below, x[low]), _path_lengths(above, x[~low])
    return out


class IsolationForest:
    """Random trees; the shorter a row's paths, the nearer its score is to 1."""

    def __init__(self, x: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 23):
        rng = np.random.default_rng(seed)
        rows = min(tree_rows, len(x))
        deepest = math.ceil(math.log2(max(2, rows)))
        self._usual = _usual_depth(rows) or 1.0
        self._trees = [_isolate(x[rng.choice(len(x), rows, replace=False)], 0, deepest, rng) for _ in range(trees)]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 2 ** (-np.mean([_path_lengths(tree, x) for tree in self._trees], axis=0) / self._usual)


def best_limit(scores: np.ndarray, good: np.ndarray) -> float:
    """The score above which texts are rejected with the fewest errors on labelled ones; infinite
    if rejecting none is best."""
    order = np.argsort(-scores, kind="stable")
    ranked = scores[order]
    gain = np.concatenate([[0], np.cumsum(np.where(good[order], -1, 1))])
    # Equal scores stay together.
    gain[1:-1][ranked[1:] == ranked[:-1]] = np.iinfo(gain.dtype).min
    cut = int(gain.argmax())
    if cut == 0:
        return math.inf
    return float((ranked[cut - 1] + ranked[cut]) / 2) if cut < len(ranked) else -math.inf


def _judge(forest: IsolationForest, limit: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for counts in batches:
        score = forest.score(features(counts)) if len(counts) else np.zeros(0)
        yield counts.assign(score=score, anomalous=score > limit)


def judge(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_marks,
    base_failed, score, kept)`` for each row of ``docs``.

    ``labels`` holds ``id_col`` and ``label_col``: 1 for good texts, 0 for bad ones. Of those that
    pass the hard limits, the good ones among ``max_rows`` grow the forest and ``max_rows`` others set
    its limit, chosen by a hash of their id. Null and empty texts have no words and fail. Repeated rows and
    rows without an id are judged like others; without labels of both kinds the hard limits alone
    decide and ``score`` is null. An empty table gives an empty result; columns that are not named
    are not read."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "quality-rules")
    texts = id_and_text(docs, id_col, text_col)
    columns = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in _COUNTS)
    counts = spark.read.parquet(write_once(texts.mapInArrow(_measure, columns), f"{folder}/counts"))
    n = F.col("n_words")
    counts = counts.withColumn("base_failed", (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * n))

    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).dropna()
    known = counts.where(~F.col("base_failed")).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * max_rows)
    known = known.toPandas()
    good = known["label"].to_numpy() == 1
    if good.all() or not good.any():
        return counts.select("*", F.lit(None).cast("double").alias("score"), (~F.col("base_failed")).alias("kept"))
    x = features(known)
    # Bad texts of one kind would hide each other, so good ones alone grow the forest.
    forest = IsolationForest(x[::2][good[::2]] if good[::2].any() else x[::2])
    limit = best_limit(forest.score(x[1::2]), good[1::2])
    judged = counts.mapInPandas(partial(_judge, forest, limit), f"{columns}, base_failed boolean, score double, anomalous boolean")
    return judged.select("doc_id", *_COUNTS, "base_failed", "score", (~F.col("base_failed") & ~F.col("anomalous")).alias("kept"))
