import random
from collections import Counter

import numpy as np
import pytest

from edgewise.llm import repeated_text
from edgewise.llm.repeated_text import remove_repeats
from edgewise.llm.suffix_merge import merge
from tests.llm.rows import TEXTS, documents


def kept_by_brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(((i if i is not None else 2**63, t) for i, t in set(rows)), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(window)
        out[i] = bytes(c for c, g in zip(data, gone) if not g)
    return out


def passages():
    """Texts made of overlapping parts of a few passages, and texts that repeat themselves."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(40)]
    base = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(10)]
    rows = [
        (i, base[i % 10][rng.randrange(300) :][: rng.randrange(1500)] + " ".join(rng.choice(words) for _ in range(rng.randrange(40))) + base[i * 7 % 10][rng.randrange(500) :])
        for i in range(100)
    ]
    odd = ["a" * 950, "ab" * 300 + "a" * 150, None, "", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "z" * 101]
    return [*rows, *((200 + i, t) for i, t in enumerate(odd)), *((300 + (i or 0), t) for i, t in TEXTS)]


@pytest.mark.parametrize("merged_bytes", [3_000, 1_000_000])
def test_removed_bytes_against_brute_force(spark, merged_bytes):
    rows = [*passages(), (None, "q" * 250)]
    found = remove_repeats(documents(spark, rows).repartition(5), merged_bytes=merged_bytes).collect()
    expected = kept_by_brute_force(rows)
    texts = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.kept) == expected[row.doc_id if row.doc_id is not None else 2**63], row.doc_id
        assert row.n_bytes == len((texts[row.doc_id] or "").encode()) == len(row.kept) + sum(s.size for s in row.removed)


def test_repeated_rows_and_rows_without_an_id_keep_first_occurrences(spark):
    rng = random.Random(5)
    one, two, three = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(3))
    rows = [(1, one), (1, one), (None, two + one), (None, three), (None, two), (None, three[:250] + "!")]
    for docs in (documents(spark, rows), documents(spark, rows).coalesce(1)):
        found = remove_repeats(docs).collect()
        kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found)
        assert kept == sorted([(1, one), (1, one), (0, two), (0, three), (0, ""), (0, "!")])


def test_only_parts_with_a_common_window_are_sorted(monkeypatch):
    """Strings around the same 40 bytes, of which two have 110 bytes in common."""
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n)).encode()
    middle, common = text(40), text(110)
    strings = [text(60) + middle + text(60) for _ in range(50)] + [common + text(50), text(30) + common]
    sorted_bytes = []
    merge_strings = repeated_text.merge
    monkeypatch.setattr(repeated_text, "merge", lambda some, depth: sorted_bytes.append(sum(map(len, some))) or merge_strings(some, depth))
    which, place = repeated_text.repeated_windows(strings, np.arange(52), np.zeros(52, np.int64))
    assert sorted(zip(which.tolist(), place.tolist())) == [(51, 30 + i) for i in range(11)]
    assert sorted_bytes == [220]


def test_a_common_string_does_not_bring_all_its_windows_together(spark):
    """Every window of the segments under the same key keeps one place under a finer key."""
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n)).encode()
    middle = text(32)
    rows = [(1, i, 0, 69, text(68) + middle + text(68)) for i in range(200)]
    segments = spark.createDataFrame(rows, "key long, doc long, start long, windows long, data binary")
    found = repeated_text._with_finer_keys(segments, 10_000).collect()
    assert sorted((r.doc, r.start + i) for r in found for i in range(r.windows)) == [(d, i) for d in range(200) for i in range(69)]
    assert all(bytes(r.data) == rows[r.doc][4][r.start : r.start + r.windows + 99] for r in found)
    sizes = Counter()
    for r in found:
        sizes[r.key] += len(r.data)
    assert max(sizes.values()) < 10_000


def test_merged_shards_sort_like_one():
    rng = random.Random(4)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 60))).encode() for _ in range(50)]
    symbols, order = merge(strings, 12, shard_bytes=200)
    text = symbols.tobytes() * 2
    prefixes = [text[i : i + 12] for i in order.tolist()]
    assert sorted(order.tolist()) == list(range(len(symbols)))
    assert [p.split(b"\0")[0] for p in prefixes] == sorted(p.split(b"\0")[0] for p in prefixes)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
