"""Phrase counts and collocations against plain counting. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm.collocations import collocations, phrase_counts

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows):
    """Occurrences of all phrases of up to four words, for each language."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(w[i : i + size]) for i in range(len(w) - size + 1))
    return counts


def expected(rows, top, least):
    out = []
    for lang, f in counted(rows).items():
        n = sum(c for p, c in f.items() if " " not in p)
        often = {p: a for p, a in f.items() if " " in p and a >= least}
        kept = []
        for p, a in often.items():
            if any(len(q) > len(p) and f" {p} " in f" {q} " and 100 * b >= 80 * a for q, b in often.items()):
                continue
            w = p.split(" ")
            cuts = [(" ".join(w[:k]), " ".join(w[k:])) for k in range(1, len(w))]
            score, _, l, r = min((2000000 * a // (f[x] + f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            kept.append((-score, -a, p.encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vocabulary = ["the", "The", "of", "New", "york", "é", "É", "漢", "\xa0x", "a-b", "to", "be", "or", "not", *(f"w{i}" for i in range(40))]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    out = [("en", None), (None, ""), ("fr", " \t.\n"), ("en", "one"), ("en", "a b " * 60_000), *[("de", "same line of words here")] * 500, *[("fr", "x  y\tz")] * 29]
    for i in range(400):
        words = rng.choice(vocabulary, rng.integers(1, 200), p=weights / weights.sum())
        marks = rng.choice([" ", "  ", "\t", ". ", ",", "\n", " to be or not to be "], len(words), p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])
        out.append((["en", "fr", "und", None][i % 4], "".join(w + m for w, m in zip(words, marks))))
    return out


@pytest.mark.parametrize("budget", [200, 1 << 21])
def test_counts_do_not_depend_on_how_the_tree_is_divided(spark, rows, budget):
    texts = spark.createDataFrame([(lang or "und", t or "") for lang, t in rows], "_lang string, _text string").repartition(5)
    counts, totals = phrase_counts(texts, 30, budget)
    want = {(lang, p): c for lang, f in counted(rows).items() for p, c in f.items() if c >= 30}
    found = counts.collect()
    assert len(found) == len(want) and {(r.lang, r.phrase): r.n for r in found} == want


@pytest.mark.parametrize("top", [15, 2000])
def test_collocations(spark, rows, top):
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, n int, phrase string").repartition(5)
    assert sorted(tuple(r) for r in collocations(docs, top).collect()) == expected(rows, top, 30)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
