"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +-1. A letter triple is bound into one vector by multiplying its
letters' vectors, each rotated by its place, so order matters. A text is the bundle, or sum, of the
vectors of all its triples, and a language is the bundle of its labelled texts. A text gets the
language whose prototype has the largest cosine with it.

Bundling is linear, so prototypes come from triple counts: these are added up by Spark over all
labelled texts, and only one small vector for each language reaches the driver.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import with_own_names
from encore.llm.text import Texts, slices, worker_cache

DIMENSIONS = 1024
LETTERS = 64  # 0: anything but a letter; 1 to 26: a to z; others share the remaining places
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    def build() -> np.ndarray:
        table = np.zeros(sys.maxunicode + 1, np.uint8)
        for point in range(sys.maxunicode + 1):
            if unicodedata.category(chr(point))[0] == "L":
                low = ord(chr(point).lower()[0])
                table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (LETTERS - 27)
        return table

    return worker_cache("letters", build)


def triple_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter triples that occur, and how often each text has them. The middle one is always a letter."""
    joined = Texts([f" {t} " for t in texts])
    letter = _letter_table()[joined.points].astype(np.int64)
    inner = np.flatnonzero(letter[1:-1]) + 1
    triple = (letter[inner - 1] * LETTERS + letter[inner]) * LETTERS + letter[inner + 1]
    present = np.flatnonzero(np.bincount(triple, minlength=LETTERS**3))
    number = np.zeros(LETTERS**3, np.int64)
    number[present] = np.arange(len(present))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(inner, joined.starts)))
    counts = np.bincount(owner * len(present) + number[triple], minlength=len(texts) * len(present))
    return present, counts.reshape(len(texts), len(present)).astype(np.float32)


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """The bound vector of each triple, one per row."""
    letters = worker_cache("letter vectors", lambda: np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS)))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[triples // LETTERS**2] * second[triples // LETTERS % LETTERS] * letters[triples % LETTERS]).astype(np.float32)


def prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their vectors of length 1 from (text, lang); rows where either is NULL teach nothing.

    The result has one vector for each distinct label.
    """

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for a, b in slices(texts):
                present, counts = triple_counts(texts[a:b])
                for lang in set(langs[a:b]):
                    row = total.setdefault(lang, np.zeros(LETTERS**3, np.int64))
                    row[present] += counts[langs[a:b] == lang].sum(axis=0, dtype=np.float64).astype(np.int64)
        for lang, row in total.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(row[at])], names=["lang", "triple", "n"])

    def bundle(table: pa.Table) -> pa.Table:
        n, triples = table["n"].to_numpy().astype(np.float64), table["triple"].to_numpy()
        vector = sum(n[a : a + 4096] @ triple_vectors(triples[a : a + 4096]) for a in range(0, len(n), 4096))
        return pa.table({"lang": table["lang"][:1], "vector": pa.array([(vector / n.sum()).tolist()])})

    seen = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = seen.mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("lang").applyInArrow(bundle, "lang string, vector array<double>").collect()
    rows.sort(key=lambda r: r.lang)
    vectors = np.array([r.vector for r in rows]).reshape(len(rows), DIMENSIONS)
    return [r.lang for r in rows], vectors


@with_own_names("_language")
def identify(docs: DataFrame, languages: list[str], vectors: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``_language``: struct(lang string, score double).

    ``score`` is the cosine, at least 0. Texts that are NULL or have no letter get 'und' and 0, as do all
    texts when no language has been learned. Equal cosines go to the label that sorts first.
    """
    shared_languages = pa.array([*languages, UNKNOWN], pa.string())
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300) if len(languages) else vectors

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            for a, b in slices(texts) if languages else ():
                present, counts = triple_counts(texts[a:b])
                if not len(present):
                    continue
                bundled = counts @ triple_vectors(present)
                length = np.linalg.norm(bundled, axis=1)
                cosine = bundled @ unit.T / np.maximum(length, 1e-9)[:, None]
                known = counts.any(axis=1)
                best[a:b] = np.where(known, cosine.argmax(axis=1), len(languages))
                score[a:b] = np.where(known, cosine.max(axis=1).clip(0, 1), 0)
            result = pa.StructArray.from_arrays([shared_languages.take(pa.array(best)), pa.array(score)], names=["lang", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, result], names=[*batch.schema.names, "_language"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, _language struct<lang: string, score: double>")


def held_out(key: str | Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of a key's text leaves ``part``; a NULL key is never held out."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))
