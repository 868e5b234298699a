import random
import re
from collections import Counter

import pytest

from edgewise.llm import spelling
from tests.llm.rows import documents


def variants(texts):
    counted = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)
    )
    words = {w: n for w, n in counted.items() if len(w) >= 6 and n >= 5}
    letters = {c for w in words for c in w}
    near = {}
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
        edits |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = (edits & words.keys()) - {w}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows)


def misspelt(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "e", "ß", word[at] * 2]) + word[at + 1 :]


def texts(seed, stems=40):
    """Made-up words with misspellings of different frequencies, some of them of each other."""
    rng = random.Random(seed)
    rows = []
    for _ in range(stems):
        word = "".join(rng.choice(["an", "er", "th", "Ü", "÷é", "x"]) for _ in range(rng.randrange(3, 8)))
        for times in (900, 150, 30, 29, 6, 5, 5, 4):
            rows += [word] * times
            word = misspelt(rng, word)
    rng.shuffle(rows)
    return [(i // 2, " ".join(rows[i : i + 50]) + ("." if i % 3 else "9")) for i in range(0, len(rows), 50)]


@pytest.mark.parametrize("range_words", [spelling.RANGE_WORDS, 9])
def test_variants_against_brute_force(spark, range_words):
    rows = [*texts(1), (None, None), (3, ""), (4, "y" * 300 + " "), *[(5, "z" * 700 + "," + "z" * 701)] * 5]
    found = spelling.group_variants(documents(spark, rows), range_words=range_words).collect()
    expected = variants([t for _, t in rows])
    assert sorted(tuple(r) for r in found) == expected
    # The made-up words reach chains of several forms.
    assert any(form and form != root for _, form, root, *_ in expected)


def test_no_words(spark):
    assert spelling.group_variants(documents(spark, [])).collect() == []
    assert spelling.group_variants(documents(spark, [(1, "rare words only"), (2, None)])).collect() == []
