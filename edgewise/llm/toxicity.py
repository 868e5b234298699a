"""Toxic documents by a classifier chain.

The chain holds one linear model for each labelled category, in a given order. Each model
sees which words a document has and the log-odds that the earlier models gave their
categories. In training those come from models that did not see the row (out of fold), so a
later model learns how far an earlier one can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts

# The models are fitted on at most this many labelled documents.
MAX_TRAINING_ROWS = 20_000
# Words kept as features for each category, by how far their share of labelled rows is off.
WORDS_PER_CATEGORY = 300
MIN_DOCUMENTS = 4
# Standard deviations by which it must be off; chance alone stays below this.
LEAST_DEVIATION = 5.0
FOLDS = 4
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Chain:
    """A fitted chain. ``weights[k]`` belongs to ``categories[k]``: one for each word, one
    for each earlier category, and the constant."""

    categories: tuple[str, ...]
    words: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    threshold: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of each category for rows of 0/1 word features."""
        scores = np.zeros((len(features), 0))
        for w in self.weights:
            scores = np.column_stack([scores, _score(np.column_stack([features, scores]), w)])
        return scores


def _score(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def fit_logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray, ridge: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on the ``used`` rows, by accelerated gradient descent.
    The last column of ``x`` is 1."""
    n = max(1, used.sum())
    mask = used.astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(12):  # largest eigenvalue, for the step size
        v = (mask * (x @ v)) @ x
        norm = np.linalg.norm(v)
        v /= max(norm, 1e-9)
    step = 1 / (0.26 * norm / n + ridge)
    w = ahead = np.zeros(x.shape[1])
    for t in range(steps):
        error = mask * (1 / (1 + np.exp(-np.clip(x @ ahead.astype(x.dtype), -30, 30))) - y)
        new = ahead - step * (error.astype(x.dtype) @ x / n + ridge * ahead)
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return w


def best_threshold(log_odds: np.ndarray, y: np.ndarray) -> float:
    """The score from which on rows count as positive for the best F1 on held-out rows, even
    odds at most."""
    order = np.argsort(-log_odds, kind="stable")
    hits = np.cumsum(y[order])
    last = np.append(np.diff(log_odds[order]) != 0, True)  # ties stand or fall together
    f1 = np.where(last, 2 * hits / (np.arange(1, len(y) + 1) + max(1, y.sum())), 0)
    at = int(f1.argmax())
    following = log_odds[order][at + 1] if at + 1 < len(y) else log_odds[order][at] - 1
    return min(0.0, float((log_odds[order][at] + following) / 2))


def fit_chain(words: Sequence[str], features: np.ndarray, labels: np.ndarray, categories: Sequence[str]) -> Chain:
    """Fit the chain on 0/1 ``features`` and ``labels``, a column for each category."""
    n, words_used = features.shape
    fold = np.arange(n) % FOLDS
    # One table for all fits: words, held-out log-odds of earlier categories, the constant.
    x = np.zeros((n, words_used + len(categories)), np.float32)
    x[:, :words_used] = features
    weights = []
    scores = np.zeros(n)
    for k in range(len(categories)):
        at = words_used + k
        x[:, at] = 1
        y = labels[:, k].astype(np.float32)
        scores = np.zeros(n)
        for f in range(min(FOLDS, n)):
            w = fit_logistic(x[:, : at + 1], y, fold != f)
            scores[fold == f] = _score(x[fold == f, :at], w)
        weights.append(fit_logistic(x[:, : at + 1], y, np.ones(n, bool)))
        x[:, at] = scores
    return Chain(tuple(categories), tuple(words), tuple(weights), best_threshold(scores, labels[:, -1]))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in parts(batches):
        found = [sorted(set(_WORD.findall(t.lower()))) for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["doc_id", "words"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Chain | None:
    """Fit a chain on ``labels(doc_id, <categories>)``, each 0 or 1, and the documents' texts.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id. Rows with a
    null label or id are left out; None is returned where no labelled document is left."""
    texts = id_and_text(docs, id_col, text_col)
    known = labels.select(labels[id_col].alias("doc_id"), *(labels[c].cast("double").alias(f"y{k}") for k, c in enumerate(categories)))
    chosen = known.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows short rows are sent to the documents, whose texts are not moved.
    rows = texts.join(F.broadcast(chosen.select("doc_id")), on="doc_id", how="left_semi")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(_words, f"doc_id {id_type}, words array<string>").join(F.broadcast(chosen), on="doc_id").persist()
    try:
        y = [f"y{k}" for k in range(len(categories))]
        total = rows.agg(F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(c) for c in y)).first()
        if not total.n:
            return None
        seen = rows.select(F.explode("words").alias("word"), *y).groupBy("word").agg(
            F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in y)
        ).where(F.col("n") >= MIN_DOCUMENTS)
        words: dict[str, None] = {}
        for c in y:
            share = total[c]
            off = F.abs(F.col(c) - share * F.col("n")) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
            words.update(dict.fromkeys(r.word for r in seen.where(off >= LEAST_DEVIATION).orderBy(F.desc(off), "word").limit(WORDS_PER_CATEGORY).select("word").collect()))
        place = {w: i for i, w in enumerate(words)}
        wanted = F.array(*map(F.lit, place)) if place else F.array().cast("array<string>")
        data = rows.orderBy(F.xxhash64("doc_id"), "doc_id").select(F.array_intersect("words", wanted).alias("words"), *y).toPandas()
    finally:
        rows.unpersist()
    features = np.zeros((len(data), len(place)), np.uint8)
    for i, found in enumerate(data["words"]):
        features[i, [place[w] for w in found]] = 1
    return fit_chain(list(words), features, data[y].to_numpy(), categories)


def _apply(chain: Chain, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = {w: i for i, w in enumerate(chain.words)}
    names = ["doc_id", *(f"p_{c}" for c in chain.categories), "rejected"]
    for batch, texts in parts(batches):
        features = np.zeros((len(texts), len(place)))
        for i, text in enumerate(texts):
            features[i, [place[w] for w in place.keys() & set(_WORD.findall(text.lower()))]] = 1
        scores = chain.log_odds(features)
        shares = [pa.array(p) for p in (1 / (1 + np.exp(-scores))).T]
        yield pa.RecordBatch.from_arrays([batch.column(0), *shares, pa.array(scores[:, -1] >= chain.threshold)], names)


def classify(docs: DataFrame, chain: Chain | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, p_<category> ..., rejected)`` for each row of ``docs``: the categories'
    probabilities in the chain's order, and whether the last one is taken as given.

    A null text counts as empty. Repeated rows and rows without an id are classified like
    any other. Without a chain nothing is rejected. Other columns are not read."""
    texts = id_and_text(docs, id_col, text_col)
    if chain is None:
        return texts.select("doc_id", F.lit(False).alias("rejected"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    shares = "".join(f", `p_{c}` double" for c in chain.categories)
    return texts.mapInArrow(partial(_apply, chain), f"doc_id {id_type}{shares}, rejected boolean")
