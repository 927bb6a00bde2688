"""Removal of long passages that occur more than once, within a document or across documents.

Recompression names the text's symbols (see ``recompression``); equal windows of words share their
anchor symbol. The first exchange finds the anchors that occur more than once, which leaves a small
part of all windows. The second exchange compares those windows as a whole. Documents then drop
every word that a repeated window covers.

Before an exchange a task settles what repeats among its own documents and sends one row for each
distinct symbol or window. A passage that a large share of all documents hold thus travels about
once for each task, not once for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.recompression import anchors
from encore.llm.storage import with_own_names
from encore.llm.text import Texts, group_equal, mix, ragged, slices, window_hashes

FOUND = "_hash long, _n int, _row long, _span long, _sure binary"


def _settled(hashes: np.ndarray, rows: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    """What a task sends: single hashes with their place, one row for each repeated hash, and the places already settled."""
    sample, group = group_equal(hashes)
    times = np.bincount(group, minlength=len(sample))
    alone = times[group] == 1
    many = np.flatnonzero(times > 1)
    again = np.flatnonzero(~alone)
    again = again[np.argsort(rows[again], kind="stable")]
    owner, first = np.unique(rows[again], return_index=True)
    settled = [s.astype("<i8").tobytes() for s in np.split(spans[again], first[1:])] if len(owner) else []
    n = int(alone.sum())
    signed = lambda *parts: np.concatenate(parts).astype(np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(signed(hashes[alone], hashes[sample[many]], mix(owner.view(np.uint64)))),
            pa.array(np.concatenate([np.ones(n), np.minimum(times[many], 2), np.full(len(owner), 2)]).astype(np.int32)),
            pa.array([*rows[alone].tolist(), *[None] * len(many), *owner.tolist()], pa.int64()),
            pa.array(np.concatenate([spans[alone], np.full(len(many) + len(owner), -1)]).astype(np.int64)),
            pa.array([None] * (n + len(many)) + settled, pa.binary()),
        ],
        names=["_hash", "_n", "_row", "_span", "_sure"],
    )


def _anchor_finder(window: int, text: str):
    """Every anchor of a document with the windows that it stands for, as start << 16 | count."""

    def run(batches):
        for batch in batches:
            rows, texts = batch.column("_row").to_numpy(), [t or "" for t in batch.column(text).to_pylist()]
            out = [[], [], []]
            for a, b in slices(texts):
                joined = Texts(texts[a:b])
                begins, ends, starts = joined.words()
                if len(begins) < window:
                    continue
                name, place = anchors(joined.hashes(begins, ends), starts, window)
                sizes = np.diff(starts)
                owner = np.repeat(np.arange(a, b), sizes)
                at = np.arange(len(begins)) - np.repeat(starts[:-1], sizes)
                whole = np.flatnonzero(at + window <= np.repeat(sizes, sizes))
                if not len(whole):
                    continue
                name, place, owner, at = name[whole], place[whole], owner[whole], at[whole]
                new = np.ones(len(whole), bool)
                new[1:] = (name[1:] != name[:-1]) | (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
                head = np.flatnonzero(new)
                length = np.diff(np.append(head, len(whole)))
                for c, v in zip(out, (name[head], rows[owner[head]], at[head] << 16 | length)):
                    c.append(v)
            if out[0]:
                yield _settled(*map(np.concatenate, out))

    return run


def _places(batch: pa.RecordBatch, i: int) -> np.ndarray:
    """All spans known for one document."""
    single, sure = batch.column("_spans")[i].as_py(), batch.column("_sures")[i].as_py()
    return np.concatenate([np.array(single or [], np.int64), *(np.frombuffer(s, "<i8") for s in sure or [])])


def _window_finder(window: int, text: str):
    """The whole windows at the places that share an anchor."""

    def run(batches):
        for batch in batches:
            rows, texts = batch.column("_row").to_numpy(), [t or "" for t in batch.column(text).to_pylist()]
            out = [[], [], []]
            for a, b in slices(texts):
                joined = Texts(texts[a:b])
                begins, ends, starts = joined.words()
                hashes = window_hashes(joined.hashes(begins, ends), window)
                for i in range(a, b):
                    spans = _places(batch, i)
                    at = np.unique(ragged(spans >> 16, spans & 0xFFFF))
                    out[0].append(hashes[starts[i - a] + at])
                    out[1].append(np.full(len(at), rows[i]))
                    out[2].append(at << 16 | 1)
            if out[0]:
                yield _settled(*map(np.concatenate, out))

    return run


def _remover(window: int, n_columns: int, text: str):
    """Words that no repeated window covers, joined by one space."""

    def run(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for i, whole in enumerate(batch.column(text).to_pylist()):
                words = (whole or "").encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
                spans = _places(batch, i)
                total.append(len(words))
                if len(spans):
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(spans >> 16)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            result = pa.StructArray.from_arrays(
                [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["n_words", "n_removed", "kept"],
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_columns], result], names=[*batch.schema.names[:n_columns], "_repeats"])

    return run


def _repeated(found: DataFrame) -> DataFrame:
    """Places of each document whose hash occurs more than once anywhere."""
    together = F.sum("_n").over(Window.partitionBy("_hash"))
    again = found.withColumn("_n", together).where((F.col("_n") > 1) & F.col("_row").isNotNull())
    return again.groupBy("_row").agg(
        F.collect_list(F.when(F.col("_span") >= 0, F.col("_span"))).alias("_spans"), F.collect_list("_sure").alias("_sures")
    )


@with_own_names("_repeats")
def remove_repeats(docs: DataFrame, window: int = 35, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``_repeats``: struct(n_words, n_removed, kept).

    A word is removed if it lies in a run of ``window`` words that also starts anywhere else, the same
    document included; all occurrences go. Words are runs of characters other than ASCII white space,
    compared unchanged. NULL and empty texts, and those shorter than the window, lose nothing.
    Repeated rows are repeated texts. Words and windows are compared by 64-bit hashes.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(*columns, F.xxhash64(F.lit(window), *[c for c, (_, kind) in zip(columns, docs.dtypes) if "map" not in kind]).alias("_row"))
    shared_anchor = _repeated(keyed.select("_row", f"`{text_col}`").mapInArrow(_anchor_finder(window, text_col), FOUND))
    shared_window = _repeated(keyed.join(shared_anchor, "_row").mapInArrow(_window_finder(window, text_col), FOUND))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    result = "_repeats struct<n_words: long, n_removed: long, kept: string>"
    whole = keyed.join(shared_window, "_row", "left").select(*columns, "_spans", "_sures")
    return whole.mapInArrow(_remover(window, len(columns), text_col), f"{schema}, {result}")
