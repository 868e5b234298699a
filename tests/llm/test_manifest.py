from hashlib import sha256

import pytest

from edgewise.llm import dataset_manifest
from tests.llm.rows import TEXTS, documents


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Root of a tree and the siblings of each leaf, straight from the definition."""
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for node, below in run:
                for i in below:
                    proofs[i] += [other for other, at in run if at is not below]
        nodes = [(digest(*(n for n, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def expected(rows):
    """``rows`` are (group, key, text, received text)."""
    def record(*fields):
        return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    groups = {}
    for group, key, text, received in rows:
        groups.setdefault(group, []).append((key, record(key, group, text), record(key, group, received)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for leaves in groups.values():
        leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
    subroots = {g: tree([leaf for _, leaf, _ in groups[g]]) for g in order}
    root, above = tree([subroots[g][0] for g in order])
    return sorted(
        (str(key), leaf, subroots[g][0], root, tuple(below + above[i]), leaf == claimed)
        for i, g in enumerate(order)
        for (key, leaf, claimed), below in zip(groups[g], subroots[g][1])
    )


def audited(spark, rows, **sizes):
    schema = "source string, doc_id long, text string, received string, part string, tree string, index string"
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], schema)
    found = dataset_manifest.audit(docs.repartition(5), ["doc_id", "source", "text"], {"text": "received"}, **sizes).collect()
    assert all((r.folded_root == r.root) == r.verified for r in found)
    return sorted((str(r.key), r.leaf, r.group_root, r.root, tuple(r.proof), r.verified) for r in found)


@pytest.mark.parametrize("sizes", [{}, {"part_leaves": 7, "block_levels": 2}, {"part_leaves": 1, "block_levels": 1}])
def test_proofs_against_the_definition(spark, sizes):
    rows = [("hot", i * 7 % 101, f"text {i}", f"text {i}" if i % 3 else f"text{i}") for i in range(100)]
    rows += [(f"é{i}" if i % 2 else f"z{i}", 1000 + i, "x\ny", "xy") for i in range(9)]
    rows += [(None, 5, None, None), (None, None, "", None), ("pair", 1, "a", "a"), ("pair", 2, "b", "a"), ("", 3, "", "")]
    rows += [("hot", 50, "text of another row with this id", "")] * 3
    assert audited(spark, rows, **sizes) == expected(rows)


def test_single_row_and_empty_table(spark):
    assert audited(spark, [("a", 1, "x", "x")]) == expected([("a", 1, "x", "x")])
    assert audited(spark, []) == []


def test_odd_texts_are_verified(spark):
    found = dataset_manifest.audit(documents(spark), ["doc_id", "text", "path"], group_col="path").collect()
    assert len(found) == len(TEXTS) and all(r.verified for r in found)
