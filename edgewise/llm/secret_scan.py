"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a run of at least 16 key-like characters with a digit, or any value that is
assigned to a name such as ``password`` or ``API_KEY``. The forest judges it by
its length, how unlike written words its character transitions are, how much of it dictionary
words cover, the path of its document, and the words next to it. It is trained from labelled
findings: a team's own, or those that :func:`label_by_format` can tell from their form.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts, text_or_empty
from edgewise.llm.forest import RandomForest
from edgewise.llm.token_counts import common_words
from edgewise.session import new_work_dir, write_once

# The forest is trained on at most this many labelled findings.
MAX_TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 50_000
TREES, DEPTH = 30, 6
REPLACEMENT = "[SECRET]"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=\-]{16,}")
# The end of a name before ``=`` or ``:``, and the value behind: quoted, or up to the next space.
_NAME = re.compile(r"[\w.\-]+\Z")
_VALUE = re.compile(r"""[=:>]*[ \t]*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|["'`]?([^\s"'`]\S*))""")
_SIGN = re.compile("[=:]")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Parts of names that hold credentials, and strings that tell one anywhere in a name.
_CREDENTIAL_PARTS = frozenset("auth credential credentials key keys pass passcode pin pwd".split())
_CREDENTIAL_NAMES = re.compile("apikey|passphrase|passwd|password|secret|token", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = re.compile(r"[a-z]{3,}")
# Characters on either side in which neighbouring words are looked for.
_REACH = 60
_FINDING = "value string, start long, path string, before array<string>, after array<string>, assigned boolean"


def _names_credential(name: str) -> bool:
    parts_of_name = (part.lower() for part in _NAME_PART.findall(name))
    return bool(_CREDENTIAL_NAMES.search(name)) or not _CREDENTIAL_PARTS.isdisjoint(parts_of_name)


def _assigned_values(text: str) -> Iterator[tuple[int, str]]:
    """Place and text of each value that follows the name of a credential and ``=`` or ``:``."""
    end = 0
    for sign in _SIGN.finditer(text):
        at = sign.start()
        if at < end:
            continue
        name = _NAME.search(text[max(0, at - _REACH) : at].rstrip(" \t\"'`]"))
        found = _VALUE.match(text, at + 1) if name and _names_credential(name.group()) else None
        if found:
            value = found.group(found.lastindex)
            value = value.rstrip(",;") if found.lastindex == 4 else value
            if value:
                end = found.start(found.lastindex) + len(value)
                yield found.start(found.lastindex), value


def _key_like(text: str) -> Iterator[tuple[int, str]]:
    """Place and text of each long run with a digit; in ``NAME=value`` that of the value."""
    for m in _CANDIDATE.finditer(text):
        at = m.start()
        for i, piece in enumerate(m.group().split("=")):
            value = piece.strip("-_/+")
            if any(c.isdigit() for c in value) and (i or len(piece) >= 16 or "=" not in m.group().strip("=-_/+")):
                yield at + piece.index(value), value
            at += len(piece) + 1


def _values(text: str) -> list[tuple[int, str]]:
    """All candidates in order. A run that is an assigned value but for signs at its ends counts once."""
    assigned = dict(_assigned_values(text))
    bare = {(start + value.index(core), core) for start, value in assigned.items() if (core := value.strip("=-_/+"))}
    return sorted({*assigned.items(), *(found for found in _key_like(text) if found not in bare)})


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in parts(batches):
        which, rows = [], []
        for i, text in enumerate(texts):
            for start, value in _values(text):
                left = text[max(0, start - _REACH) : start]
                before = _WORD.findall(left.lower())[-2:]
                end = start + len(value)
                after = _WORD.findall(text[end : end + _REACH].lower())[:1]
                which.append(i)
                rows.append((value, start, before, after, left.rstrip(" \t\"'`>").endswith(("=", ":"))))
        at = pa.array(which, pa.int32())
        value, start, before, after, assigned = zip(*rows) if rows else ((),) * 5
        words = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), pa.array(value, pa.string()), pa.array(start, pa.int64()), batch.column(2).take(at)]
            + [pa.array(before, words), pa.array(after, words), pa.array(assigned, pa.bool_())],
            ["doc_id", "value", "start", "path", "before", "after", "assigned"],
        )


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """All candidates of all texts: ``(doc_id, value, start, path, before, after, assigned)``
    with the neighbouring words, and whether the value follows ``=`` or ``:``."""
    path = docs[path_col].cast("string") if path_col in docs.columns else F.lit(None).cast("string")
    texts = docs.select(docs[id_col].alias("doc_id"), text_or_empty(docs[text_col]).alias("text"), path.alias("path"))
    return texts.mapInArrow(_find, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_FINDING}")


def label_by_format() -> Column:
    """1 for a value assigned to a name such as ``token`` or ``password``; 0 for plain
    numbers, UUIDs, words, references such as ``${NAME}`` or ``getenv(...)``, and long values of
    few different characters; null where the form tells nothing."""
    names = F.array(*map(F.lit, ("token", "secret", "password", "passwd", "key", "apikey", "credential", "auth")))
    word = F.col("value").rlike(r"^\p{L}?\p{Ll}{0,14}[.!?)]*$") | F.col("value").rlike(r"^[$<{%]|^[\w.]+[(\[].*[)\]]$")
    uuid = F.col("value").rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
    few = (F.length("value") >= 16) & (F.size(F.array_distinct(F.split("value", ""))) < 6)
    plain = F.col("value").rlike("^[0-9_=/+-]+$") | uuid | word | few
    return F.when(plain, 0).when(F.col("assigned") & F.arrays_overlap("before", names), 1)


class Evidence:
    """What the features are measured against: the corpus' dictionary with its character
    transitions, and how often paths and neighbouring words went with secrets."""

    def __init__(self, words: dict[str, int], labelled: pd.DataFrame):
        self.dictionary = frozenset(w for w in words if len(w) > 2)
        pairs: Counter[str] = Counter()
        firsts: Counter[str] = Counter()
        for word, times in words.items():
            for a, b in zip(word, word[1:]):
                pairs[a + b] += times
                firsts[a] += times
        self.transitions = {p: -math.log((n + 1) / (firsts[p[0]] + 40)) for p, n in pairs.items()}
        yes: Counter[str] = Counter()
        no: Counter[str] = Counter()
        for path, before, after, label in zip(labelled["path"], labelled["before"], labelled["after"], labelled["label"]):
            (yes if label else no).update({f"/{path}", *before, *after})
        total = math.log((sum(labelled["label"]) + 1) / (len(labelled) - sum(labelled["label"]) + 1))
        self.odds = {k: math.log((yes[k] + 1) / (no[k] + 1)) - total * (yes[k] + no[k] > 5) for k in yes | no}

    def features(self, value: str, path: str | None, words: list[str]) -> tuple[float, ...]:
        """Length, share of digits, surprise at the transitions, share covered by dictionary
        words, and the evidence of the path and of the strongest neighbouring word."""
        low = value.lower()
        steps = [self.transitions.get(low[i : i + 2], 8.0) for i in range(len(low) - 1)]
        covered = sum(len(w) for w in _LETTERS.findall(low) if w in self.dictionary)
        near = [self.odds.get(w, 0.0) for w in words]
        return (
            float(min(len(value), 1000)), sum(c.isdigit() for c in value) / len(value), sum(steps) / max(1, len(steps)),
            covered / len(value), self.odds.get(f"/{path}", 0.0), max(near, default=0.0, key=abs),
        )


def _features(evidence: Evidence, rows: pd.DataFrame) -> np.ndarray:
    columns = zip(rows["value"], rows["path"], rows["before"], rows["after"])
    found = [evidence.features(value, path, [*before, *after]) for value, path, before, after in columns]
    return np.array(found, np.float64).reshape(len(rows), -1)


def _judge(evidence: Evidence, forest: RandomForest, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        shares = forest.probability(_features(evidence, rows))
        yield rows[["doc_id", "start", "value"]].assign(probability=shares)


def scan(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = "source",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``(doc_id, start, value, probability, is_secret)`` for each candidate in ``docs``;
    ``start`` counts characters from 0.

    ``labelled`` has the columns of :func:`candidates` and ``label`` (0 or 1); without it the
    candidates of ``docs`` whose form tells are used, at most ``max_rows`` by a hash of their
    value. Where only one label occurs it is given to every candidate, and where none does no
    candidate counts as a secret. Null and empty texts have no candidates; repeated rows are
    scanned one by one; a null path is a path like any other."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "secret-scan")
    found = spark.read.parquet(write_once(candidates(docs, id_col, text_col, path_col), f"{folder}/candidates"))
    if labelled is None:
        labelled = found.withColumn("label", label_by_format())
    chosen = labelled.where(F.col("label").isNotNull()).orderBy(F.xxhash64("value", "start"), "value").limit(max_rows)
    chosen = spark.read.parquet(write_once(chosen.select("value", "path", "before", "after", "label"), f"{folder}/labelled"))
    known = chosen.toPandas()
    result = ["doc_id", "start", "value", "probability", (F.col("probability") >= 0.5).alias("is_secret")]
    if known["label"].nunique() < 2:
        return found.withColumn("probability", F.lit(float(known["label"].max()) if len(known) else 0.0)).select(*result)
    common = common_words(id_and_text(docs, id_col, text_col), DICTIONARY_WORDS).toLocalIterator()
    words: Counter[str] = Counter()
    for row in common:
        for word in _WORD.findall(row.word.lower()):
            words[word] += row.times
    evidence = Evidence(words, known)
    forest = RandomForest(_features(evidence, known), known["label"].to_numpy(np.float64), TREES, DEPTH)
    id_type = found.schema["doc_id"].dataType.simpleString()
    judged = found.mapInPandas(partial(_judge, evidence, forest), f"doc_id {id_type}, start long, value string, probability double")
    return judged.select(*result)


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret of ``findings`` replaced in the text of its document: short
    values and words only where they are assigned, as they may mean something else elsewhere. All
    other columns and all other texts are returned unchanged."""
    secrets = findings.where("is_secret").groupBy("doc_id").agg(F.collect_set("value").alias("values"))
    # Longer values first, as one may be part of another.
    secrets = secrets.select(
        F.col("doc_id").alias("found_id"),
        F.expr("array_sort(values, (a, b) -> length(b) - length(a))").alias("found_values"),
    )
    held = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    joined = held.join(secrets, F.col(f"doc.{id_col}").eqNullSafe(F.col("found_id")), "left")

    def replaced(text: Column, value: Column) -> Column:
        quoted = F.concat(F.lit(r"([=:>][ \t]*[\"'`]?)\Q"), F.replace(value, F.lit("\\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
        common = value.rlike(r"^\p{L}{1,15}$") | (F.length(value) < 8)
        return F.when(common, F.regexp_replace(text, quoted, F.lit(f"$1{REPLACEMENT}"))).otherwise(F.replace(text, value, F.lit(REPLACEMENT)))

    text = F.when(F.col("found_id").isNull() & F.col("found_values").isNull(), F.col(f"doc.{text_col}")).otherwise(
        F.reduce("found_values", F.col(f"doc.{text_col}"), replaced)
    )
    return joined.select(*((text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))
