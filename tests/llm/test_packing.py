import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgewise.llm.packing import best_fit, cross, evolve, full_bins, pack, token_pieces
from edgewise.llm.word_tokens import WordTokenizer
from tests.llm.rows import TEXTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


# Words that the tokenizer treats in special ways, made up for this test.
ODD = ["it's DON'T 'reD we'll'm", "a\x1cb\x85c\xa0d", "ΑΣ Σ ΟΣ.", "<|endoftext|>a<|startoftext|> x", "İx ǅ ﬁ ½ ²3 ×÷ µ ÉÀß Ÿ"]


def test_pieces_hold_the_librarys_ids(spark, library):
    rows = [*TEXTS, *((100 + i, t) for i, t in enumerate(ODD))]
    expected = []
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for n, start in enumerate(range(0, len(ids), 512)):
            part = ids[start : start + 512]
            expected.append((i, n, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    found = [tuple(r) for r in token_pieces(documents(spark, rows), TOKENIZER, 512, 1).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def check(rows, n, capacity):
    assert len(rows) == n
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


def test_words_stand_between_any_blanks(library):
    texts = ["", " ", "one\t\ttwo\r\nthree", "  before and after \n", "\x00 \x0b zero"]
    with open(TOKENIZER, encoding="utf-8") as f:
        ids, ends = WordTokenizer(f.read()).encode(texts)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


@pytest.mark.parametrize("region", [50, 10_000])
def test_packing_is_gapless_and_near_the_least_number(spark, region):
    lengths = np.random.default_rng(3).integers(1, 60, 600).tolist() + [100] * 5
    pieces = spark.createDataFrame([(i % 400, i // 400, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    used = check(pack(pieces, 100, region_pieces=region).collect(), len(lengths), 100)
    assert used <= -(-sum(lengths) // 100) + 2


def test_crossover_keeps_every_piece_within_capacity():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 70, 300)
    parents = []
    for _ in range(2):
        bin_of = np.full(300, -1)
        best_fit(lengths, rng.permutation(300), bin_of, [], 100)
        parents.append(bin_of)
    child = cross(lengths, *parents, 100, rng)
    assert child.min() == 0 and np.bincount(child, lengths).max() <= 100


def triplets(seed, n=400, capacity=1000):
    """Lengths that fill ``n`` bins exactly, three to a bin, in random order."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, n)
    second = np.array([rng.integers(250, (capacity - x) // 2 + 1) for x in first])
    return rng.permutation(np.concatenate([first, second, capacity - first - second]))


@pytest.mark.parametrize("seed", range(3))
def test_crossover_comes_close_to_packings_that_fill_every_bin(seed):
    lengths = triplets(seed)
    without, crossed = (evolve(lengths, [], 1000, seed, children) for children in (0, 100))
    assert np.bincount(crossed, lengths).max() <= 1000 and np.bincount(crossed).min() > 0
    assert crossed.max() + 1 <= 405 < without.max() + 1


def test_full_bins_have_no_room():
    lengths = np.array([100, 50, 50, 50, 25, 25, 60, 30, 10, 99, 3, 40, 40, 20])
    pieces = np.arange(len(lengths))
    found, after = full_bins(lengths, pieces, 100, 7)
    placed = found >= 0
    assert set(found[placed]) == set(range(7, after)) and (np.bincount(found[placed] - 7, lengths[placed]) == 100).all()
    assert not placed[[9, 10]].any()


def test_empty_table(spark):
    pieces = token_pieces(documents(spark, []), TOKENIZER, 512, 1)
    assert pack(pieces, 512).collect() == []
