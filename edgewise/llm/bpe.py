"""Byte-pair merging: the score-ordered agenda of adjacent symbol pairs, and a per-worker
memory of the words already encoded.

A word is a list of symbol ids. The best-scored pair of neighbours anywhere in the word is
joined first (the leftmost of equals) until no pair can be joined. Most words are short, so
:meth:`PairTable.merge_rows` runs one agenda per row of a matrix, all rows in step;
:meth:`PairTable.merge_long` keeps a heap and takes n log n steps for a word of any length.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

NO_PAIR = np.iinfo(np.int32).max
# Words of more symbols than this go through the heap, one at a time.
ROW_WIDTH = 48


class PairTable:
    """Which neighbours can be joined: ``(left, right) -> (order, joined)``; the smallest
    order is joined first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, order: np.ndarray, joined: np.ndarray):
        keys = (left.astype(np.int64) << 32) | right
        by_key = np.argsort(keys, kind="stable")
        self._keys = keys[by_key]
        self._order = order[by_key].astype(np.int32)
        self._joined = joined[by_key].astype(np.int32)
        self._found: dict[int, tuple[int, int]] | None = None

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == keys, self._order[at], NO_PAIR), self._joined[at]

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (padded with -1 on the right). Joined symbols
        stand where their left part stood; the other places become -1."""
        n, width = symbols.shape
        # One more column stands for "no neighbour"; index -1 reaches it too.
        sym = np.full((n, width + 1), -1, np.int32)
        sym[:, :width] = symbols
        order = np.full((n, width + 1), NO_PAIR, np.int32)
        joined = np.full((n, width + 1), -1, np.int32)
        live = np.argwhere((sym[:, :-1] >= 0) & (sym[:, 1:] >= 0))
        r, c = live[:, 0], live[:, 1]
        order[r, c], joined[r, c] = self.find(sym[r, c], sym[r, c + 1])
        after = np.tile(np.arange(1, width + 2, dtype=np.int16), (n, 1))
        after[:, -1] = width
        before = np.tile(np.arange(-1, width, dtype=np.int16), (n, 1))
        rows = np.arange(n)
        while len(rows):
            at = order[rows].argmin(axis=1)
            open_rows = order[rows, at] != NO_PAIR
            rows, at = rows[open_rows], at[open_rows]
            if not len(rows):
                break
            gone = after[rows, at]
            following = after[rows, gone]
            sym[rows, at] = joined[rows, at]
            sym[rows, gone] = -1
            order[rows, gone] = NO_PAIR
            after[rows, at] = following
            before[rows, following] = at
            left = before[rows, at]
            for i, j in ((at, following), (left, at)):
                found, new = self.find(sym[rows, i], sym[rows, j])
                order[rows, i], joined[rows, i] = found, new
            order[:, width] = NO_PAIR
        return sym[:, :width]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length with a heap of pairs."""
        if self._found is None:
            values = zip(self._order.tolist(), self._joined.tolist())
            self._found = dict(zip(self._keys.tolist(), values))
        find, sym, n = self._found.get, list(symbols), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []

        def add(i: int, j: int) -> None:
            pair = find((sym[i] << 32) | sym[j])
            if pair is not None:
                agenda.append((pair[0], i, sym[i], sym[j], pair[1]))

        for i in range(n - 1):
            add(i, i + 1)
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right, new = heapq.heappop(agenda)
            j = after[i]
            if sym[i] != left or j >= n or sym[j] != right:
                continue  # one of the two was joined with another symbol meanwhile
            sym[i], sym[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    pair = find((sym[a] << 32) | sym[b])
                    if pair is not None:
                        heapq.heappush(agenda, (pair[0], a, sym[a], sym[b], pair[1]))
        return [s for s in sym if s >= 0]

    def merge_words(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words. ``symbols`` holds them one after another, ``counts`` the
        symbols of each; the result has the same form."""
        starts = np.cumsum(counts) - counts
        sizes = np.zeros(len(counts), np.int64)
        merged: list[tuple[np.ndarray, np.ndarray]] = []
        for i in np.flatnonzero(counts > ROW_WIDTH).tolist():
            word = np.array(self.merge_long(symbols[starts[i] : starts[i] + counts[i]].tolist()), np.int32)
            sizes[i] = len(word)
            merged.append((np.array([i]), word))
        # Rows of like length share a matrix, so padding stays small.
        low = 0
        for high in (4, 8, 12, 16, 24, ROW_WIDTH):
            chosen = np.flatnonzero((counts > low) & (counts <= high))
            low = high
            for first in range(0, len(chosen), 20_000):
                part = chosen[first : first + 20_000]
                rows = np.full((len(part), high), -1, np.int32)
                rows[np.arange(high) < counts[part][:, None]] = symbols[spans(starts[part], counts[part])]
                joined = self.merge_rows(rows)
                kept = joined >= 0
                sizes[part] = kept.sum(axis=1)
                merged.append((part, joined[kept]))
        out_starts = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.int32)
        for part, ids in merged:
            out[spans(out_starts[part], sizes[part])] = ids
        return out, sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + size - 1`` of every span, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


class WordMemory:
    """Ids of the words met so far in this worker; only new words are encoded.

    ``encode(words)`` returns the ids of all words, one after another, and the count of
    each. Beyond ``limit`` words the memory starts anew, which bounds its size and changes
    no result."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 800_000):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._slot: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)

    def ids(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (lists of words), one after another, and where each text ends."""
        texts = list(texts)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        return self.ids_of(pa.array(list(chain.from_iterable(texts)), pa.large_string()), counts)

    def ids_of(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`ids`, for the words of all texts in one array and the count of each text."""
        # Each distinct word of these texts is looked up once.
        coded = words.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self._slot]
        if new and len(new) + len(self._slot) > self._limit:
            self._forget()
            new = words
        if new:
            ids, sizes = self._encode(new)
            self._slot.update(zip(new, range(len(self._slot), len(self._slot) + len(new))))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids])
        slots = np.fromiter(map(self._slot.__getitem__, words), np.int64, len(words))
        slots = slots[coded.indices.to_numpy()]
        sizes = self._sizes[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids[spans(self._starts[slots], sizes)], ends[np.cumsum(counts)]
