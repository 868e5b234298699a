"""Small helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of text handled at a time inside a task; a longer text forms a part of its own.
PART_CHARS = 2_000_000


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``(doc_id, text)`` of ``docs``; a null text becomes the empty text."""
    return docs.select(docs[id_col].alias("doc_id"), text_or_empty(docs[text_col]).alias("text"))


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def parts(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut the batches so that each part's texts hold about ``PART_CHARS`` characters."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > PART_CHARS:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose id is not among ``dropped``'s only
    column. Rows without an id stay."""
    return docs.join(dropped, docs[id_col] == dropped[dropped.columns[0]], "left_anti")
