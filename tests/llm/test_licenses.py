"""Licence notices against a version that looks at every block. All texts but the notices are made up."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from encore.llm.licenses import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def expected(text, templates, threshold):
    own = words(text)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(own) - len(p) + 1) if own[i : i + len(p)] == p]
        places += found
        base |= {label} if found else set()
    for label, notice in templates:
        wanted, span = set(words(notice)), len(words(notice))
        best = max((len(wanted & set(own[i : i + span])) for i in range(max(1, len(own) - span + 1))), default=0)
        if best >= math.ceil(threshold * len(wanted) - 1e-9):
            labels.add(label)
            score = max(score, best / len(wanted))
    return (
        len(own), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if places else score,
    )


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    common = [w for _, t in TEMPLATES for w in words(t)]
    out = [None, "", "!?", "Under the MIT License", "under the mit\nlicense under the mit license", "apache license version 2é", "CC BY-NC CC by/nc",
           "x " * 300_000 + TEMPLATES[1][1], "ÉTÉ İ license"]
    for _, notice in TEMPLATES:
        w = words(notice)
        out += [notice, "before " + notice + " after", " ".join(w[: len(w) // 2]), " ".join(["gone" if i % 6 == 3 else x for i, x in enumerate(w)])]
    out += [" ".join(rng.choice([*common, "other", "words"], rng.integers(1, 120))) for _ in range(300)]
    return out


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_every_block_is_found(spark, texts, threshold):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[9]])], "doc_id long, text string, _text string").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs, threshold=threshold).collect()}
    for i, text in enumerate([*texts, texts[9]]):
        if len(text or "") < 100_000:
            assert found[i] == pytest.approx(expected(text, TEMPLATES, threshold)), text
    assert found[7][5] == "mit" and found[7][6] == 1.0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
