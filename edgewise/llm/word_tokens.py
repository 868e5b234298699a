"""Ids of a word-level byte-pair tokenizer (a ``tokenizers`` JSON file that lower-cases the
text, drops white space and merges each word on its own), remembered by word.

Words of printable ASCII and Latin-1 letters, nearly all there are, are merged by
:class:`edgewise.llm.bpe.PairTable`. Any other word goes to the tokenizers library, as do words
that may hold a special token."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgewise.llm.bpe import PairTable, WordMemory

_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# The tokenizer's own pattern, for lower-case words of the characters above.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level tokenizers write each byte: printable ones stand for
    themselves, the others for the code points from 256 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordTokenizer:
    """Encoder of whole texts; ``config`` is the text of the tokenizer's JSON file."""

    def __init__(self, config: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(config)
        parsed = json.loads(config)
        model, pre = parsed["model"], parsed["pre_tokenizer"]["pretokenizers"][0]
        names = [n["type"] for n in parsed["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or names != _NORMALIZERS or pre["pattern"].get("Regex") != _PATTERN:
            raise ValueError("this encoder knows lower-casing byte-level BPE tokenizers with the usual word pattern only")
        vocabulary, self._end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, joined = (
            np.array([vocabulary[name] for name in names], np.int64)
            for names in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])
        )
        self._pairs = PairTable(left, right, np.arange(len(merges)), joined)
        letters = _byte_letters()
        self._byte = np.array([vocabulary[letters[b]] for b in range(256)], np.int32)
        self._last_byte = np.array([vocabulary[letters[b] + self._end] for b in range(256)], np.int32)
        self._special = [t["content"] for t in parsed["added_tokens"]]
        self._memory = WordMemory(self._encode_words)
        self._pieces = WordMemory(self._merge)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case pieces, from their bytes; the last one closes the piece."""
        data = [p.encode() for p in pieces]
        counts = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self._byte[raw]
        last = np.cumsum(counts) - 1
        symbols[last] = self._last_byte[raw[last]]
        return self._pairs.merge_words(symbols, counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [bool(_PLAIN.fullmatch(w)) and not ("<" in w and any(s in w for s in self._special)) for w in words]
        ids, ends = self._pieces.ids(_PIECES.findall(w.lower()) if ok else [] for w, ok in zip(words, plain))
        sizes = np.diff(ends, prepend=0)
        others = [i for i, ok in enumerate(plain) if not ok and words[i]]
        if not others:
            return ids, sizes
        found = [e.ids for e in self._library.encode_batch([words[i] for i in others], add_special_tokens=False)]
        # The other words' ids go in where these words stand.
        at = np.repeat(ends[others], list(map(len, found)))
        sizes[others] = list(map(len, found))
        return np.insert(ids, at, np.fromiter(chain.from_iterable(found), np.int32)), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, without added special tokens, and where each
        text ends."""
        spaced = pa.array(texts, pa.large_string())
        for space in "\n\t\r":
            spaced = pc.replace_substring(spaced, space, " ")
        # Split by Arrow, as most words are known and need no Python string.
        words = pc.split_pattern(spaced, " ")
        return self._memory.ids_of(words.flatten(), words.value_lengths().to_numpy().astype(np.int64))
