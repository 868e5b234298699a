"""Suffix order of many strings by merging shard Burrows-Wheeler transforms.

Each shard's suffixes are sorted on their own. The shards are then merged without comparing
suffixes: an interleave of the shards that is sorted by the first ``h`` symbols becomes one
sorted by the first ``h + 1`` when every entry moves to its preceding symbol's place (the last-
to-first mapping), taken in the present order. After ``depth`` refinements equal prefixes of
that length stand side by side, and each run of them is a repeated interval.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 17


def _symbols(strings: list[bytes]) -> np.ndarray:
    """The strings one after another, each closed by symbol 0. UTF-8 never uses the bytes C0,
    C1 and F5 to FF, so every byte gets a symbol above 0 in the same order."""
    raw = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
    out = np.where(raw < 0xC0, raw + 1, raw - 1).astype(np.uint8)
    out[np.cumsum([len(s) + 1 for s in strings]) - 1] = 0
    return out


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of all cyclic suffixes in order, by prefix doubling."""
    n = len(symbols)
    place = np.arange(n)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.roll(symbols, -i)
    length = 8
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]])).astype(np.uint64)
        if int(rank.max()) == n - 1 or length >= n:
            return order
        key = rank << np.uint64(32) | rank[(place + length) % n]
        length *= 2


def shard_transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, before, last_to_first)`` of one shard: its sorted suffixes, the symbol before
    each, and where the suffix that starts with that symbol stands."""
    order = sort_suffixes(symbols)
    before = symbols[order - 1]
    last_to_first = np.empty(len(order), np.int32)
    last_to_first[np.argsort(before, kind="stable")] = np.arange(len(order), dtype=np.int32)
    return order, before, last_to_first


def merge(strings: list[bytes], depth: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, order)``: the closed strings one after another, and the starts of all
    suffixes sorted by their first ``depth`` symbols."""
    groups: list[list[bytes]] = [[]]
    size = 0
    for s in strings:
        if size and size + len(s) > shard_bytes:
            groups.append([])
            size = 0
        groups[-1].append(s)
        size += len(s) + 1
    shards = [_symbols(g) for g in groups]
    orders, befores, moves, at = [], [], [], 0
    for symbols in shards:
        order, before, last_to_first = shard_transform(symbols)
        orders.append(order + at), befores.append(before), moves.append(last_to_first + np.int32(at))
        at += len(symbols)
    order, before, move = map(np.concatenate, (orders, befores, moves))
    if len(shards) > 1:
        interleave = np.arange(len(order), dtype=np.int32)
        if depth % 2:
            interleave = move[interleave[np.argsort(before[interleave], kind="stable")]]
        # Two refinements at once: by the symbol before, then by the one before that.
        before = before[move].astype(np.uint16) << np.uint16(8) | before
        move = move[move]
        for _ in range(depth // 2):
            interleave = move[interleave[np.argsort(before[interleave], kind="stable")]]
        order = order[interleave]
    return np.concatenate(shards), order


def equal_to_previous(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``length`` symbols with the one
    before it. All suffixes must hold that many symbols."""
    words = np.zeros(len(symbols), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | np.roll(symbols, -i)
    same = np.ones(len(order), bool)
    same[:1] = False
    for i in (*range(0, length - 8, 8), length - 8):
        at = np.flatnonzero(same)
        same[at] = words[order[at] + i] == words[order[at - 1] + i]
    return same
