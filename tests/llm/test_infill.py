"""Fill-in-the-middle examples against a line-by-line version, and the exact way back. Texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from encore.llm.infill import WideCharacters, cut_places, infill_examples, restored_text

TEXTS = [
    None, "", "\n", "one line", "one line\n", "a\nb\n\nc", "é漢😀\nß\nplain\n😀", "\n\n\n", "a<S>b\nc", "ends with <\nP>\nS>", "x\r\ny\x0b z\n",
    "lä " * 400_000 + "\n" + "end", *(f"line {i}\n" * i for i in range(2, 40)),
]


def expected(doc_id, text, unit):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "char"])
def test_examples_and_the_way_back(spark, unit):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "a\nb\nc")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, _id int").repartition(3)
    found = infill_examples(docs, unit=unit).withColumn("back", restored_text("output", "form")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(((i, *expected(i, t, unit), t or "") for i, t in rows), key=key)
    assert sorted((tuple(r) for r in found), key=key) == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_share_of_plain_texts_and_other_marks(spark):
    docs = spark.createDataFrame([(i, "a\nb[m]\nc" if i == 0 else "a\nb\nc") for i in range(2000)], "doc_id long, text string")
    found = infill_examples(docs, rate=30, suffix_first=0, marks=("[p]", "[s]", "[m]"))
    rows = found.withColumn("back", restored_text("output", "form", ("[p]", "[s]", "[m]"))).collect()
    assert 0.25 < sum(r.form == "psm" for r in rows) / len(rows) < 0.35
    assert {r.form for r in rows} == {"plain", "psm"} and all(r.back == ("a\nb[m]\nc" if r.doc_id == 0 else "a\nb\nc") for r in rows)


def test_empty_table(spark):
    assert infill_examples(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_conversion_between_bytes_and_characters():
    text = "aé漢😀b\n" * 50 + "plain" * 20
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    sizes = np.array([len(text[:i].encode()) for i in chars])
    assert (wide.bytes(chars) == sizes).all() and (wide.chars(sizes) == chars).all()
    assert cut_places([b""], np.array([[5, 7]]), "line")[1].tolist() == [[0, 0]]
