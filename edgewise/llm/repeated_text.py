"""Repeated passages: every string of ``LENGTH`` bytes that also starts earlier in the corpus
is removed, except where it occurs first.

Suffix sorting a whole corpus in one place is impossible, so the windows of ``LENGTH`` bytes are
first grouped such that equal windows always meet: a window's key is the smallest hash among
the ``GRAM``-byte strings inside it. Neighbouring windows whose smallest string is the same one
form a segment; no two windows of a segment are equal. Of segments with equal bytes only the earliest can hold a first occurrence; the others
are removed whole. Where different segments share a key, the suffixes of what they may have in common are ordered by merging
shard Burrows-Wheeler transforms (:mod:`edgewise.llm.suffix_merge`), and the repeated
intervals tell which windows start earlier elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.batches import parts, text_or_empty
from edgewise.llm.suffix_merge import equal_to_previous, merge
from edgewise.session import new_work_dir, write_once

LENGTH = 100
GRAM = 32
# Bytes of a text looked at together when its keys are found; their places take 22 bits.
_PIECE = 4_000_000
_PLACE_BITS = 22
# Bytes whose suffixes are merged together; a key with more is spread over pairs of parts.
MERGED_BYTES = 1_000_000
# The key of the last row without an id.
_NO_ID = 2**63 - 1

_SEGMENT = np.dtype([("key", "u8"), ("content", "u8"), ("doc", "i8"), ("start", "i8"), ("windows", "i4")])


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes (a power of two)."""
    factor = 0x9E3779B97F4A7C15
    hashes = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < length:  # hashes of twice the size from two neighbours
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = factor * factor % 2**64
        size *= 2
    return hashes


def window_keys(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes of up to 2**22 bytes, where the string of ``gram``
    bytes (a power of two) with the smallest mixed hash starts in it, the leftmost of equals;
    and the hashes of all such strings."""
    hashes = _string_hashes(data, gram)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The upper bits decide, the lower ones carry the place.
    least = hashes & np.uint64(2**64 - 2**_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    wanted, size = length - gram + 1, 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = wanted - size
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (least & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64), hashes


def _segments_of(docs: list[tuple[int, bytes]]) -> np.ndarray:
    """Segments of all windows of the given documents."""
    found = []
    pieces = [(i, at, text[at : at + _PIECE + LENGTH - 1]) for i, text in docs for at in range(0, max(1, len(text) - LENGTH + 1), _PIECE)]
    pieces = [p for p in pieces if len(p[2]) >= LENGTH]
    while pieces:
        # Pieces of about _PIECE bytes are joined, so short texts cost no calls of their own.
        size = n = 0
        while n < len(pieces) and (not n or size + len(pieces[n][2]) <= _PIECE):
            size += len(pieces[n][2])
            n += 1
        some, pieces = pieces[:n], pieces[n:]
        data = b"".join(p[2] for p in some)
        ends = np.cumsum([len(p[2]) for p in some])
        starts = ends - [len(p[2]) for p in some]
        places, hashes = window_keys(np.frombuffer(data, np.uint8))
        # A segment ends where the smallest string is another one, and with its text.
        first = np.zeros(len(places) + 1, bool)
        first[1:-1] = places[1:] != places[:-1]
        first[starts] = True
        stops = ends - LENGTH + 1
        first[stops] = True
        at = np.flatnonzero(first)
        which = np.searchsorted(ends, at, side="right")
        inside = np.append(at[:-1] < stops[which[:-1]], False) & (at < len(places))
        at, until, which = at[inside], np.append(at[1:], len(places))[inside], which[inside]
        out = np.empty(len(at), _SEGMENT)
        out["key"] = hashes[places[at]]
        view = memoryview(data)
        more = LENGTH - 1
        out["content"] = [xxhash.xxh3_64_intdigest(view[a : b + more]) for a, b in zip(at.tolist(), until.tolist())]
        out["doc"] = np.array([p[0] for p in some], np.int64)[which]
        out["start"] = at - starts[which] + np.array([p[1] for p in some], np.int64)[which]
        out["windows"] = until - at
        found.append(out)
    return np.concatenate(found) if found else np.empty(0, _SEGMENT)


def _earliest(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments sorted by key, content and place, and which are the first of their content.
    Of segments at the same place, which repeated rows have, only one is returned."""
    segments = segments[np.lexsort([segments[c] for c in ("start", "doc", "content", "key")])]
    repeated = np.zeros(len(segments), bool)
    repeated[1:] = np.logical_and.reduce([segments[c][1:] == segments[c][:-1] for c in ("start", "doc", "content", "key")])
    segments = segments[~repeated]
    same = (segments["key"][1:] == segments["key"][:-1]) & (segments["content"][1:] == segments["content"][:-1])
    return segments, np.concatenate([[True], ~same])[: len(segments)]


def _deal_segments(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed segments by bucket of their key. Later copies within these texts are set apart at
    once, so a passage with many copies does not fill its bucket."""
    for batch, texts in parts(batches):
        docs = [(i, t.encode("utf-8", "surrogatepass")) for i, t in zip(batch.column(0).to_pylist(), texts)]
        segments, first = _earliest(_segments_of(docs))
        later = segments[~first]
        segments = segments[first]
        bucket = segments["key"] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = [(b, segments[order[x:y]].tobytes(), later[b::buckets].tobytes()) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y or b < len(later)]
        bucket_ids, kept, removed = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket_ids, pa.int32()), pa.array(kept, pa.binary()), pa.array(removed, pa.binary())], ["bucket", "segments", "later"]
        )


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """All segments of a bucket: later copies are removed whole (key null), and the earliest
    of each content is looked at further (with its key) where another shares its key."""
    segments = np.frombuffer(b"".join(rows["segments"]), _SEGMENT)
    removed = np.frombuffer(b"".join(rows["later"]), _SEGMENT)
    segments, first = _earliest(segments)
    removed = np.concatenate([removed, segments[~first]])
    segments = segments[first]
    change = segments["key"][1:] != segments["key"][:-1]
    mixed = ~(np.concatenate([[True], change]) & np.concatenate([change, [True]]))[: len(segments)]
    both = np.concatenate([removed, segments[mixed]])
    keys = pd.array(both["key"].view(np.int64), "Int64")
    keys[: len(removed)] = pd.NA
    return pd.DataFrame({"doc": both["doc"], "start": both["start"], "windows": both["windows"].astype(np.int64), "key": keys})


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments listed beside each text."""
    for batch, texts in parts(batches):
        doc, start, windows, key, data = [], [], [], [], []
        for i, text, listed in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()):
            whole = text.encode("utf-8", "surrogatepass")
            for s in listed:
                doc.append(i), start.append(s["start"]), windows.append(s["windows"]), key.append(s["key"])
                data.append(whole[s["start"] : s["start"] + s["windows"] + LENGTH - 1])
        columns = [pa.array(x, pa.int64()) for x in (key, doc, start, windows)] + [pa.array(data, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "start", "windows", "data"])


def _shared_parts(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings with a window whose hash occurs twice or more, and the first and the last such
    window of each. Equal windows have equal hashes, so no repeated window lies elsewhere."""
    half = 1 << (LENGTH.bit_length() - 1)
    hashes = _string_hashes(np.frombuffer(b"".join(strings), np.uint8), half)
    # The first and the last bytes of a window, which overlap, tell the whole window.
    hashes = hashes[: len(hashes) - LENGTH + half] * np.uint64(0xBF58476D1CE4E5B9) + hashes[LENGTH - half :]
    sizes = np.array([len(s) for s in strings])
    which = np.repeat(np.arange(len(strings)), sizes)
    place = np.flatnonzero(which[: len(hashes)] == which[LENGTH - 1 :])
    hashes = hashes[place]
    ordered = np.sort(hashes)
    twice = np.append(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), np.uint64(2**64 - 1))
    place = place[twice[np.searchsorted(twice, hashes)] == hashes]
    found, first = np.unique(which[place], return_index=True)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    begins = (np.cumsum(sizes) - sizes)[found]
    return found, place[first] - begins, place[last] - begins


def repeated_windows(strings: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``strings`` that also start earlier: the string and the place in it.
    ``doc`` and ``start`` say where each string begins. Most strings that share a key have no
    window in common, so only the parts that may are sorted."""
    found, first, last = _shared_parts(strings)
    if not len(found):
        return found, first
    which, place = _repeated_in([strings[i][a : b + LENGTH] for i, a, b in zip(found, first, last)], doc[found], start[found] + first)
    return found[which], first[which] + place


def _repeated_in(strings: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    symbols, order = merge(strings, LENGTH)
    ends = np.cumsum([len(s) + 1 for s in strings])
    begins = ends - [len(s) + 1 for s in strings]
    which = np.searchsorted(ends, order, side="right")
    whole = order + LENGTH < ends[which]
    order, which = order[whole], which[whole]
    interval = np.cumsum(~equal_to_previous(symbols, order, LENGTH))
    place = order - begins[which]
    # The first of each interval in corpus order stays.
    by_place = np.lexsort([start[which] + place, doc[which], interval])
    same = interval[by_place][1:] == interval[by_place][:-1]
    at_same_place = same & (doc[which[by_place]][1:] == doc[which[by_place]][:-1]) & (
        (start[which] + place)[by_place][1:] == (start[which] + place)[by_place][:-1]
    )
    later = by_place[1:][same & ~at_same_place]
    return which[later], place[later]


def _merge_segments(merged_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group: removed windows as runs ``(doc, start, windows)``."""

    def removed(table: pa.Table) -> pa.RecordBatch:
        doc, start = table.column("doc").to_numpy(), table.column("start").to_numpy()
        which, place = repeated_windows(table.column("data").to_pylist(), doc, start)
        order = np.lexsort([place, which])
        which, place = which[order], place[order]
        first = np.concatenate([[True], (which[1:] != which[:-1]) | (place[1:] != place[:-1] + 1)])[: len(which)]
        at = np.flatnonzero(first)
        size = np.diff(np.append(at, len(which)))
        columns = [doc[which[at]], start[which[at]] + place[at], size]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "start", "windows"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 2_000):
            held.append(batch.slice(at, 2_000))
            if sum(b.column(4).nbytes for b in held) < merged_bytes:
                continue
            table = pa.Table.from_batches(held)
            group = table.column("group").to_numpy()
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield removed(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield removed(pa.Table.from_batches(held))


def _finer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments cut into shorter ones, whose key also names the smallest string of twice ``GRAM``
    bytes in their windows."""
    for batch in batches:
        for at in range(0, batch.num_rows, 10_000):
            key, doc, start, windows, data = batch.slice(at, 10_000).columns
            key, doc, start, windows = (c.to_numpy() for c in (key, doc, start, windows))
            strings = data.to_pylist()
            places, hashes = window_keys(np.frombuffer(b"".join(strings), np.uint8), gram=2 * GRAM)
            which = np.repeat(np.arange(len(windows)), windows)
            # Each string holds LENGTH - 1 bytes more than windows.
            window = np.arange(len(which)) - (np.cumsum(windows) - windows)[which]
            place = places[np.arange(len(which)) + which * (LENGTH - 1)]
            first = np.flatnonzero(np.append(True, (which[1:] != which[:-1]) | (place[1:] != place[:-1])))
            size = np.diff(np.append(first, len(which)))
            which, window, finer = which[first], window[first], hashes[place[first]]
            finer = (key[which].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + finer).view(np.int64)
            data = [strings[i][a : a + n + LENGTH - 1] for i, a, n in zip(which, window, size)]
            columns = [pa.array(c, pa.int64()) for c in (finer, doc[which], start[which] + window, size)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], ["key", "doc", "start", "windows", "data"])


def _with_finer_keys(segments: DataFrame, merged_bytes: int) -> DataFrame:
    """The segments, those of a key with over ``merged_bytes`` under finer keys: a common
    string stands in many different windows, which need not all be compared."""
    large = segments.groupBy("key").agg(F.sum(F.octet_length("data")).alias("size")).where(F.col("size") > merged_bytes)
    large = F.broadcast(large.select("key"))  # few, by their size
    finer = segments.join(large, on="key").select("key", "doc", "start", "windows", "data").mapInArrow(_finer_keys, segments.schema)
    return segments.join(large, on="key", how="left_anti").unionByName(finer)


def _merged_runs(segments: DataFrame, merged_bytes: int) -> DataFrame:
    """Removed runs among segments that share a key. A key with over ``merged_bytes`` is cut
    into parts, and each pair of parts is merged, so no task holds more than two."""
    sizes = segments.groupBy("key").agg(F.ceil(F.sum(F.octet_length("data")) / merged_bytes).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc", "start"), F.col("parts")).cast("int")
    dealt = segments.join(sizes, on="key").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 2, F.lit(0)))).alias("other")
    # With more than one part, each is paired with every other one and so also sees itself.
    dealt = dealt.select("*", other).withColumn("other", F.when(F.col("parts") == 1, 0).otherwise(F.col("other") + (F.col("other") >= F.col("own")).cast("int")))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    rows = dealt.select(group, "doc", "start", "windows", "data").repartition(F.col("group")).sortWithinPartitions("group")
    return rows.mapInArrow(partial(_merge_segments, merged_bytes), "doc long, start long, windows long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the removed runs out of each text."""
    span = pa.struct([("start", pa.int64()), ("size", pa.int64())])
    for batch, texts in parts(batches):
        sizes, spans, kept = [], [], []
        for text, runs in zip(texts, batch.column(2).to_pylist()):
            data = text.encode("utf-8", "surrogatepass")
            found: list[list[int]] = []
            for run in sorted((r["start"], r["start"] + r["windows"] + LENGTH - 1) for r in runs or ()):
                if found and run[0] <= found[-1][1]:
                    found[-1][1] = max(found[-1][1], run[1])
                else:
                    found.append(list(run))
            bounds = [0, *(x for run in found for x in run), len(data)]
            sizes.append(len(data))
            spans.append([{"start": a, "size": b - a} for a, b in found])
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
            ["doc", "n_bytes", "removed", "kept"],
        )


def _with_keys(docs: DataFrame, id_col: str, text_col: str, folder: str) -> tuple[DataFrame, int]:
    """``(doc, text)`` of all rows and how many have no id. Those get the largest keys, one each
    in the order of the input, and are written first, so that every later read sees the same."""
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc"), text_or_empty(docs[text_col]).alias("text"))
    place = F.monotonically_increasing_id()
    nameless = texts.where(F.col("doc").isNull()).select(
        F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit(2**33 - 1)).alias("row"), "text"
    )
    nameless = spark.read.parquet(write_once(nameless, f"{folder}/nameless"))
    sizes = sorted((r["part"], r["count"]) for r in nameless.groupBy("part").count().collect())
    total = sum(n for _, n in sizes)
    if not total:
        return texts, 0
    firsts, first = [], _NO_ID - total + 1
    for part, n in sizes:
        firsts.append((part, first))
        first += n
    keyed = nameless.join(F.broadcast(spark.createDataFrame(firsts, "part long, first long")), on="part")
    return texts.where(F.col("doc").isNotNull()).unionByName(keyed.select((F.col("first") + F.col("row")).alias("doc"), "text")), total


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", merged_bytes: int = MERGED_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for each document: its length as UTF-8, the removed
    runs ``(start, size)`` in order, and the bytes that stay, which may begin or end inside a
    character.

    A byte is removed if a string of 100 bytes over it also starts earlier: in a document with
    a smaller id, or before it in the same one. Strings never cross documents. Ids are
    integers. Each row without one is a document of its own after all others, in the order of
    the input; their keys take as many of the largest 64-bit integers. Rows that share an id count
    as one document, and a string at the same place in both is no repeat. Null and empty texts keep
    nothing. An empty table gives an empty result; other columns are not read."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeats")
    texts, nameless = _with_keys(docs, id_col, text_col, folder)
    # Buckets follow the input, so that each one's segments fit into a task.
    buckets = max(8, 4 * texts.rdd.getNumPartitions())
    dealt = texts.mapInArrow(partial(_deal_segments, buckets), "bucket int, segments binary, later binary")
    settled = dealt.groupBy("bucket").applyInPandas(_settle, "doc long, start long, windows long, key long")
    runs = spark.read.parquet(write_once(settled, f"{folder}/segments"))
    listed = runs.where(F.col("key").isNotNull()).groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "key")).alias("listed"))
    # Both reads of the texts by document use this one exchange.
    by_doc = texts.repartition(F.col("doc"))
    segments = by_doc.join(listed, on="doc").select("doc", "text", "listed").mapInArrow(
        _read_segments, "key long, doc long, start long, windows long, data binary"
    )
    segments = spark.read.parquet(write_once(segments, f"{folder}/mixed"))
    merged = _merged_runs(_with_finer_keys(segments, merged_bytes), merged_bytes)
    removed = runs.where(F.col("key").isNull()).drop("key").unionByName(merged)
    removed = removed.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    cut = by_doc.join(removed, on="doc", how="left").select("doc", "text", "runs").mapInArrow(
        _cut, "doc long, n_bytes long, removed array<struct<start:long,size:long>>, kept binary"
    )
    doc_id = F.when(F.col("doc") <= _NO_ID - nameless, F.col("doc")).alias("doc_id")
    return cut.select(doc_id, "n_bytes", "removed", "kept")
