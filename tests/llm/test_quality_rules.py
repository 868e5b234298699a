import random
import re
from collections import Counter

import numpy as np

from edgewise.llm import quality_rules
from tests.llm.rows import TEXTS, documents

SPACE = "[\x20\x09-\x0d]+"


def counted(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
    )


def odd_texts():
    rng = random.Random(8)
    made_up = [" ".join(rng.choice("ab") for _ in range(rng.randrange(40))) for _ in range(60)]
    lines = ["\n".join(rng.choice(["x y", "x  y", " ", "", "é\x85z", "#1 $"]) for _ in range(9)) for _ in range(30)]
    return [*TEXTS, *enumerate(made_up + lines + ["a b c d e " * 2, "a b c d", "a\x1cb\xa0c"], 100)]


def test_counts_against_brute_force(spark):
    rows = odd_texts()
    labels = spark.createDataFrame([(1, 1, "x")], "doc_id long, quality int, text string")
    found = quality_rules.judge(documents(spark, rows), labels).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in found) == Counter((i, *counted(t)) for i, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)  # one label alone sets no limit


def labelled(n, seed):
    """Made-up texts; one in eight is shouted or full of symbols."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(1, 10))) for _ in range(rng.randrange(40, 200))]
        bad = rng.random() < 0.125
        if bad:
            words = [w.upper() + "!!" for w in words] if rng.random() < 0.5 else [w + "&%" for w in words]
        rows.append((i, " ".join(words).capitalize() if not bad else " ".join(words), int(not bad)))
    return rows


def test_forest_rejects_held_out_bad_texts(spark):
    rows = labelled(2000, 4)
    labels = spark.createDataFrame([(i, good) for i, _, good in rows[:1200]] + [(9999, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(documents(spark, [r[:2] for r in rows]), labels).collect()}
    held_out = rows[1200:]
    assert sum(kept[i] for i, _, good in held_out if not good) <= 0.05 * sum(not good for *_, good in held_out)
    assert sum(not kept[i] for i, _, good in held_out if good) <= 0.02 * sum(good for *_, good in held_out)


def test_limit_has_the_fewest_errors():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scores, good = rng.integers(0, 6, 12) / 6, rng.random(12) < 0.6
        limit = quality_rules.best_limit(scores, good)
        errors = [((scores > t) == good).sum() for t in np.arange(-0.1, 1.2, 1 / 12)]
        assert ((scores > limit) == good).sum() == min(errors)


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(documents(spark, []), labels).collect() == []
