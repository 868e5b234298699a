import hashlib
import random
import re

import numpy as np
import xxhash

from edgewise.llm import exact_dedup, near_dedup
from tests.llm.rows import TEXTS, documents


def normalized(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_copies_against_brute_force(spark):
    found = exact_dedup.find_copies(documents(spark).repartition(40)).collect()
    assert len(found) == len(TEXTS)
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(normalized(text), []).append(i)
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_digest[bytes(row.digest)]
        assert row.doc_id in ids
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
        assert row.group_size == len(ids)


def test_dropping_copies_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 7, 8, 9, 10, 11, 12, 12]


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_brute_force(values):
    """Smallest id reachable over links of at most two differing bits."""
    label = {i: i for i, _ in values}
    changed = True
    while changed:
        changed = False
        for i, a in values:
            for j, b in values:
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i] = label[j]
                    changed = True
    return label


def test_near_duplicates_against_brute_force(spark):
    with_id = [(i, simhash(t)) for i, t in TEXTS if i is not None]
    expected = groups_by_brute_force(sorted(set(with_id)))
    rows = near_dedup.near_duplicate_groups(documents(spark)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        if row.doc_id is not None:
            assert row.component_id == expected[row.doc_id]
            assert row.fingerprint % 2**64 == dict(with_id)[row.doc_id]


def test_links_join_close_fingerprints_in_small_and_split_trees(spark):
    rng = random.Random(5)
    centers = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centers for _ in range(25)})
    marked = spark.createDataFrame(
        [(int(np.uint64(v).astype(np.int64)), i) for i, v in enumerate(values)], "fingerprint long, doc_id long"
    )
    expected = groups_by_brute_force(list(enumerate(values)))
    for tree_size in (7, 1000):
        root = list(range(len(values)))

        def find(i):
            while root[i] != i:
                i = root[i]
            return i

        for link in near_dedup.fingerprint_links(marked, tree_size=tree_size).collect():
            a, b = sorted((find(link.src), find(link.dst)))
            root[b] = a
        assert [find(i) for i in range(len(values))] == [expected[i] for i in range(len(values))]


def test_one_of_each_group_stays(spark):
    docs = documents(spark)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and None in ids and not {2, 4, 5, 8, 14} & set(ids)


def test_empty_table(spark):
    empty = documents(spark, [])
    assert exact_dedup.find_copies(empty).collect() == []
    assert near_dedup.near_duplicate_groups(empty).collect() == []
    assert near_dedup.drop_near_duplicates(empty).collect() == []
