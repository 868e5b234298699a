"""Encoding and decoding with a merge-type SentencePiece model.

The text is cut where a space follows anything else: no piece of such a model spans that
place, so the words between can be merged on their own and remembered. Every word met for
the first time is merged by the agenda in :mod:`edgewise.llm.bpe` and compared with what the
sentencepiece library makes of it; a difference stops the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from edgewise.llm.batches import id_and_text, parts
from edgewise.llm.bpe import PairTable, WordMemory, spans

SPACE = "▁"
# New words compared with the library at a time.
CHECKED_WORDS = 2_000
_WORDS = re.compile(" ( *[^ ]*)")


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one space that starts it. Further spaces
    before a word belong to it; a closing space makes an empty word."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    return _WORDS.findall(" " + text) if "" in words else words


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its ``.model`` file."""

    def __init__(self, model: bytes):
        self._library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.vocab_size()
        self._bytes = {lib.id_to_piece(i): i for i in range(size) if lib.is_byte(i)}
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self._piece = {lib.id_to_piece(i): i for i in range(size) if i not in special}
        left, right, order, joined = [], [], [], []
        rank = {s: n for n, s in enumerate(sorted({lib.get_score(i) for i in self._piece.values()}, reverse=True))}
        for piece, i in self._piece.items():
            if any(c not in self._piece for c in piece) or SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} needs characters or spaces that this encoder does not join")
            for cut in range(1, len(piece)):
                a, b = self._piece.get(piece[:cut]), self._piece.get(piece[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), joined.append(i), order.append(rank[lib.get_score(i)])
        self._pairs = PairTable(*(np.array(x, np.int64) for x in (left, right, order, joined)))
        spelled = [
            bytes([int(p[3:5], 16)]) if lib.is_byte(i) else b"" if i in special else p.replace(SPACE, " ").encode()
            for i, p in enumerate(map(lib.id_to_piece, range(size)))
        ]
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_size = np.array([len(s) for s in spelled], np.int64)
        self._spelled_start = np.cumsum(self._spelled_size) - self._spelled_size
        self._opens = np.array([p.startswith(SPACE) for p in map(lib.id_to_piece, range(size))])
        self._memory = WordMemory(self._encode_words)

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The characters' pieces of all words, each with its opening space, one after
        another, and their count by word. A character without a piece becomes its bytes,
        which no pair contains."""
        text = SPACE + SPACE.join(words).replace(" ", SPACE)
        codes, which = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
        by_code = [
            [self._piece[c]] if c in self._piece else [self._bytes[f"<0x{b:02X}>"] for b in c.encode()]
            for c in map(chr, codes.tolist())
        ]
        size = np.array(list(map(len, by_code)), np.int64)
        flat = np.array(list(chain.from_iterable(by_code)), np.int32)
        places = np.concatenate([[0], np.cumsum(size[which])])
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return flat[spans((np.cumsum(size) - size)[which], size[which])], np.diff(places[ends], prepend=0)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self._pairs.merge_words(*self._symbols(words))
        ends = np.cumsum(sizes)
        # A word of spaces alone would run into the next one, so it closes its group.
        cuts = {*range(CHECKED_WORDS, len(words), CHECKED_WORDS), len(words)}
        cuts.update(i + 1 for i, word in enumerate(words) if word[-1:] in ("", " "))
        first = 0
        for last in sorted(cuts):
            self._check(words[first:last], ids[ends[first] - sizes[first] : ends[last - 1]])
            first = last
        return ids, sizes

    def _check(self, words: list[str], ids: np.ndarray) -> None:
        """Compare with the library, which gets the words as one text."""
        text = " ".join(words)
        expected = self._library.encode(text) if text else ids.tolist()  # it gives "" no opening space
        if ids.tolist() != expected:
            raise ValueError(f"sentencepiece encodes a text otherwise: {text!r}")
        if self._library.decode(expected) != text:
            raise ValueError(f"sentencepiece decodes the ids of a text otherwise: {text!r}")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text ends."""
        return self._memory.ids(map(words_of, texts))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Texts spelled by ids that :meth:`encode` gave."""
        data = self._spelled[spans(self._spelled_start[ids], self._spelled_size[ids])]
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        places = np.concatenate([[0], np.cumsum(self._spelled_size[ids])])
        # The encoder put one space before the text; it goes again.
        first = starts[starts < ends]
        drop = places[first[self._opens[ids[first]]]]
        keep = np.ones(len(data), bool)
        keep[drop] = False
        offsets = np.concatenate([[0], places[ends]])
        offsets -= np.searchsorted(drop, offsets)
        return pa.LargeStringArray.from_buffers(
            len(ends), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])
        ).cast(pa.string())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec for each worker process; its memory of words outlives a task."""
    return PieceCodec(model)


def _encode_batches(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = _codec(model)
    for batch, texts in parts(batches):
        ids, ends = codec.encode(texts)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, codec.decode(ids, ends)], ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)``: the ids of each whole text, without begin and end ids,
    and the text that they decode to.

    A null text counts as empty and has no ids. Repeated rows and null ids are kept as they
    are; an empty table gives an empty result. Other columns of ``docs`` are not read. The
    model file is read where the job is started and sent to the tasks."""
    rows = id_and_text(docs, id_col, text_col)
    with open(model_path, "rb") as f:
        model = f.read()
    schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ])
    return rows.mapInArrow(partial(_encode_batches, model), schema)
