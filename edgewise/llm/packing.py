"""Packing tokenized documents into sequences of fixed length with a grouping genetic
algorithm.

A document longer than a sequence is cut into full pieces and a rest; all other documents
stay whole. The pieces are dealt by hash into regions of about ``REGION_PIECES``, and each
region is packed by ``ISLANDS`` populations on their own. An individual is a whole packing.
Crossover puts well-filled bins of one parent into the other, removes the bins that now hold
a piece twice, and fits the displaced pieces in anew. After each epoch an island's best packing
moves to the next island. At the end the regions' bins with room left are taken apart and
their pieces packed again together, in ever fewer regions, until one region is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.llm.batches import id_and_text, parts
from edgewise.llm.word_tokens import WordTokenizer
from edgewise.session import new_work_dir, write_once

REGION_PIECES = 20_000
ISLANDS = 3
EPOCHS = 2
# Packings an island keeps, the children of an epoch, and how many may fail in a row.
POPULATION = 6
CHILDREN = 100
PATIENCE = 30
# Chance of a well-filled bin to be injected where the other parent packs its pieces well, too.
INJECTED_SHARE = 0.1
# Bins filled less than this share are packed again with those of other regions.
FULL_SHARE = 0.999


@lru_cache(maxsize=1)
def _tokenizer(config: str) -> WordTokenizer:
    return WordTokenizer(config)


def _cut(config: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(config)
    for batch, texts in parts(batches):
        ids, ends = tokenizer.encode(texts)
        which, piece, start, length, crc = [], [], [], [], []
        first = 0
        for i, end in enumerate(ends.tolist()):
            whole = np.append(ids[first:end], end_id).astype("<u4")
            first = end
            for n, at in enumerate(range(0, len(whole), capacity)):
                part = whole[at : at + capacity]
                which.append(i), piece.append(n), start.append(at), length.append(len(part))
                crc.append(zlib.crc32(part.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(which, pa.int32())), pa.array(piece, pa.int32())]
            + [pa.array(x, pa.int64()) for x in (start, length, crc)],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each whole text's ids and ``end_id``,
    cut every ``capacity`` ids. A null text is empty and is one piece, ``end_id`` alone."""
    texts = id_and_text(docs, id_col, text_col)
    with open(tokenizer_path, encoding="utf-8") as f:
        config = f.read()
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(partial(_cut, config, end_id, capacity), schema)


def best_fit(lengths: np.ndarray, pieces: np.ndarray, bin_of: np.ndarray, room: list[int], capacity: int) -> None:
    """Put ``pieces``, the longest first, into the bin with the least room that suffices, or
    into a new one. ``room`` holds each bin's free places; it and ``bin_of`` are changed."""
    by_room: dict[int, list[int]] = {}
    for b, free in enumerate(room):
        by_room.setdefault(free, []).append(b)
    rooms = sorted(by_room)
    for piece, size in zip(pieces.tolist(), lengths[pieces].tolist()):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            free = rooms[at]
            chosen = by_room[free].pop()
            if not by_room[free]:
                del by_room[free], rooms[at]
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        bin_of[piece] = chosen
        room[chosen] = left = free - size
        if left not in by_room:
            insort(rooms, left)
            by_room[left] = []
        by_room[left].append(chosen)


def full_bins(lengths: np.ndarray, pieces: np.ndarray, capacity: int, number: int) -> tuple[np.ndarray, int]:
    """Bins without any room left, each made of a long piece and one or two others.

    Returns the bin of each of ``pieces``, -1 for those that are left over, and the next free
    number; bins are numbered from ``number``."""
    order = np.argsort(lengths[pieces], kind="stable")
    # How many pieces of each length are left, and where in ``order`` they end.
    held = np.bincount(lengths[pieces], minlength=capacity + 1)
    ends = np.cumsum(held)
    found = np.full(len(pieces), -1)
    for longest in np.flatnonzero(held)[::-1].tolist():
        gap = capacity - longest
        while held[longest]:
            held[longest] -= 1
            others = [gap] if gap and held[gap] else []
            if gap and not others:
                small = held[1:gap]
                second = np.flatnonzero((small > 0) & (small[::-1] > 0)) + 1
                second = second[(2 * second > gap) | ((2 * second == gap) & (held[second] > 1))]
                if not len(second):
                    held[longest] += 1
                    break
                others = [int(second[-1]), gap - int(second[-1])]
            held[others] -= 1
            if len(others) == 2 and others[0] == others[1]:
                held[others[0]] -= 1
            for size in (longest, *others):
                ends[size] -= 1
                found[order[ends[size]]] = number
            number += 1
    return found, number


def _finish(lengths: np.ndarray, bin_of: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit the pieces without a bin, the longest first."""
    placed = bin_of >= 0
    room = (capacity - np.bincount(bin_of[placed], lengths[placed])).astype(int).tolist() if placed.any() else []
    rest = np.flatnonzero(~placed)
    best_fit(lengths, rest[np.argsort(-lengths[rest], kind="stable")], bin_of, room, capacity)
    return bin_of


def cross(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A packing made of well-filled bins of ``b``, above all those with pieces that ``a`` packs
    badly, and of the well-filled bins of ``a`` that share no piece with them. Displaced
    pieces first form bins without room, where they can; the others are best-fitted."""
    fill_a, fill_b = np.bincount(a, lengths), np.bincount(b, lengths)
    broken = fill_a < np.median(fill_a)
    chance = np.full(len(fill_b), INJECTED_SHARE)
    chance[b[broken[a]]] = 0.7
    taken = (fill_b >= np.median(fill_b)) & (rng.random(len(fill_b)) < chance)
    injected = taken[b]
    broken[a[injected]] = True
    stay = ~broken[a]
    # The bins that stay, then the injected ones, numbered from 0.
    source = np.where(injected, b + len(broken), a)
    child = np.full(len(a), -1)
    placed = stay | injected
    _, child[placed] = np.unique(source[placed], return_inverse=True)
    displaced = rng.permutation(np.flatnonzero(~placed))
    child[displaced], _ = full_bins(lengths, displaced, capacity, child.max() + 1)
    return _finish(lengths, child, capacity)


def _scattered(lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A new packing: bins without room from random parts of the pieces, the others best-fitted."""
    bin_of, number = np.full(len(lengths), -1), 0
    for part in np.array_split(rng.permutation(len(lengths)), rng.integers(1, 4)):
        bin_of[part], number = full_bins(lengths, part, capacity, number)
    return _finish(lengths, bin_of, capacity)


def _worth(lengths: np.ndarray, bin_of: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better, then fuller and emptier ones rather than even ones."""
    fill = np.bincount(bin_of, lengths)
    return len(fill), -float((fill**2).sum())


def evolve(
    lengths: np.ndarray, parents: list[np.ndarray], capacity: int, seed: int, children: int = CHILDREN
) -> np.ndarray:
    """One island's epoch: the best packing found from ``parents`` and new ones, as each
    piece's bin. It ends early at the least number of bins that can hold all pieces, or when
    ``PATIENCE`` children in a row were no better than the best packing."""
    rng = np.random.default_rng(seed)
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    # The first packing takes pieces strictly by length.
    population = list(parents) or [_finish(lengths, np.full(len(lengths), -1), capacity)]
    if min(p.max() for p in population) + 1 <= least:
        return min(population, key=lambda p: p.max())
    while len(population) < POPULATION:
        population.append(_scattered(lengths, capacity, rng))
    ranked = sorted(((_worth(lengths, p), p) for p in population), key=lambda x: x[0])
    idle = 0
    for _ in range(children):
        if ranked[0][0][0] <= least or idle == PATIENCE:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = cross(lengths, ranked[a][1], ranked[b][1], capacity, rng)
        best = ranked[0][0]
        ranked = sorted([*ranked, (_worth(lengths, child), child)], key=lambda x: x[0])[:POPULATION]
        idle = 0 if ranked[0][0] < best else idle + 1
    return ranked[0][1]


def _epoch(capacity: int, epoch: int, islands: int):
    @F.pandas_udf("array<int>")
    def run(lengths: pd.Series, own: pd.Series, guest: pd.Series, island: pd.Series) -> pd.Series:
        rows = zip(lengths, own, guest, island)
        return pd.Series([
            evolve(np.asarray(x), [np.asarray(p) for p in (a, b) if p is not None], capacity, epoch * islands + i).astype(np.int32)
            for x, a, b, i in rows
        ])

    return run


def _pack_regions(pieces: DataFrame, regions: int, capacity: int, islands: int, folder: str) -> DataFrame:
    """Deal ``pieces`` into regions and pack each; adds ``region`` and ``bin``."""
    spark = pieces.sparkSession
    columns = pieces.columns
    dealt = pieces.withColumn("region", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(regions)))
    grouped = dealt.groupBy("region").agg(F.collect_list(F.struct(*columns)).alias("items"))
    grouped = spark.read.parquet(write_once(grouped, f"{folder}/regions"))
    none = F.lit(None).cast("array<int>")
    state = grouped.select(
        "region", F.col("items.length").alias("lengths"), none.alias("own"), none.alias("guest"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
    ).repartition(F.col("region"), F.col("island"))
    for epoch in range(EPOCHS):
        packed = state.select("region", "lengths", "island", _epoch(capacity, epoch, islands)("lengths", "own", "guest", "island").alias("own"))
        packed = spark.read.parquet(write_once(packed, f"{folder}/epoch={epoch}"))
        elite = packed.select("region", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("own").alias("guest"))
        state = packed.join(elite, on=["region", "island"])
    best = packed.groupBy("region").agg(F.min_by("own", F.struct(F.array_max("own"), "island")).alias("bins"))
    placed = grouped.join(best, on="region").select("region", F.explode(F.arrays_zip("items", "bins")).alias("x"))
    return placed.select(*(F.col("x.items")[c].alias(c) for c in columns), "region", F.col("x.bins").alias("bin"))


def pack(
    pieces: DataFrame, capacity: int, region_pieces: int = REGION_PIECES, islands: int = ISLANDS
) -> DataFrame:
    """``pieces``, which have a ``length`` of 1 to ``capacity``, with ``sequence_id`` and
    ``offset``: their places in sequences of at most ``capacity`` without gaps.

    Rows are packed one by one, so repeated rows each get a place. The column names
    ``region``, ``bin``, ``sequence_id`` and ``offset`` are this function's own."""
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "packing")
    columns = pieces.columns
    left = spark.read.parquet(write_once(pieces, f"{folder}/pieces"))
    n = left.count()
    done: list[DataFrame] = []
    while True:
        level = len(done)
        regions = max(1, -(-n // region_pieces))
        placed = _pack_regions(left, regions, capacity, islands, f"{folder}/level={level}")
        bins = placed.withColumn("fill", F.sum("length").over(Window.partitionBy("region", "bin")))
        placed = spark.read.parquet(write_once(bins, f"{folder}/level={level}/placed"))
        number = F.lit(level << 56) + F.shiftleft("region", 24) + F.col("bin")
        placed = placed.withColumn("sequence_id", number)
        open_bins = placed.where(F.col("fill") < FULL_SHARE * capacity)
        n_open = open_bins.count() if regions > 1 else 0
        # Regions whose bins mostly stay open hold pieces that fit no better elsewhere.
        if regions == 1 or n_open > n // 2:
            done.append(placed)
            break
        done.append(placed.where(F.col("fill") >= FULL_SHARE * capacity))
        left, n = open_bins.select(*columns), n_open
        if not n:
            break
    order = Window.partitionBy("sequence_id").orderBy("doc_id", "piece")
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length")
    return reduce(DataFrame.unionByName, done).select(*columns, "sequence_id", before.alias("offset"))
