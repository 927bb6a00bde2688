"""Finding licence notices in texts: an exact set-similarity join of text blocks with notice templates.

A block is any run of as many words as the template has. It matches if it holds enough of the template's
distinct words. The template words are ordered by how rare they are in the whole corpus. A matching block
cannot lack all of the rarest few, so only text around one of those is looked at (prefix filter); the text must be
long enough (length filter), and enough template words that rank behind the rare one must stand near it (positional
filter). What passes is counted exactly, for every block at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text import slices

# Exact phrases whose label is certain.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Common notices, in the words of the licences' own recommended headers.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-2", "either version 2 of the License, or (at your option) any later version"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3", "either version 3 of the License, or (at your option) any later version"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]

_IN_WORD = np.zeros(256, bool)  # digits, letters and every byte of a character beyond ASCII
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts, one after the other, and each text's first word and the end of all."""
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]  # bytes change A to Z only
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(ends - begins, out=offsets[1:])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    text_ends = np.cumsum([len(t) + 1 for t in encoded])
    return words, np.append(0, np.searchsorted(begins, text_ends))


@dataclass
class Template:
    label: str
    words: list[bytes]  # distinct, the rarest first
    span: int  # words in the notice, and so in a block
    needed: int = field(default=0)  # distinct words that a matching block holds at least


def words_of(text: str) -> list[bytes]:
    return split_words([text])[0].to_pylist()


def _word_counter(vocabulary: pa.Array):
    def run(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in slices(texts):
                at = pc.index_in(split_words(texts[a:b])[0], value_set=vocabulary)
                total += np.bincount(at.drop_null().to_numpy(), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    return run


def order_templates(docs: DataFrame, templates: list[tuple[str, str]], threshold: float, text_col: str = "text") -> list[Template]:
    """The templates with their words ordered by frequency in all texts of ``docs``.

    Only words of the templates are counted, so what reaches the driver does not grow with the corpus.
    """
    split = [(label, words_of(text)) for label, text in templates]
    known = sorted({w for _, words in split for w in words})
    counter = _word_counter(pa.array(known, pa.large_binary()))
    found = docs.select(f"`{text_col}`").mapInArrow(counter, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    often = {known[r.word]: r.n for r in found}
    out = []
    for label, words in split:
        distinct = sorted(set(words), key=lambda w: (often.get(w, 0), w))
        if distinct:
            out.append(Template(label, distinct, len(words), max(1, math.ceil(threshold * len(distinct) - 1e-9))))
    return out


def phrase_places(at: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand one after the other in one text."""
    n = len(phrase)
    starts = np.flatnonzero(at[: max(0, len(at) - n + 1)] == phrase[0])
    for k in range(1, n):
        starts = starts[at[starts + k] == phrase[k]]
    return starts[owner[starts] == owner[starts + n - 1]]


def best_blocks(template: Template, ranks: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a matching block, and the most distinct template words that one of their blocks holds.

    ``ranks`` has each word's rank in the template, the rarest word first, or -1.
    """
    span, needed = template.span, template.needed
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    rare = np.flatnonzero((ranks >= 0) & (ranks <= len(template.words) - needed))
    if not len(rare):
        return nothing
    owner = np.searchsorted(text_starts, rare, side="right") - 1
    low = np.maximum(rare - span + 1, text_starts[owner])
    high = np.minimum(rare + span, text_starts[owner + 1])
    fits = high - low >= needed
    place = np.flatnonzero(ranks >= 0)
    for rank in np.unique(ranks[rare]):
        behind = place[ranks[place] >= rank]
        mine = ranks[rare] == rank
        near = np.searchsorted(behind, high[mine]) - np.searchsorted(behind, low[mine])
        fits[mine] &= near >= needed
    if not fits.any():
        return nothing
    change = np.zeros(len(ranks) + 1, np.int64)
    np.add.at(change, low[fits], 1)
    np.add.at(change, high[fits], -1)
    place = place[np.cumsum(change)[place] > 0]
    rank, owner = ranks[place], np.searchsorted(text_starts, place, side="right") - 1
    # a word counts in the blocks that end at it or later, up to its next occurrence or the end of its reach
    order = np.lexsort((place, rank))
    after = np.full(len(place), len(place))
    same = rank[order[1:]] == rank[order[:-1]]
    after[order[:-1][same]] = order[1:][same]
    reach = np.minimum(place + span, text_starts[owner + 1])
    change = np.zeros(len(place) + 1, np.int64)
    change[: len(place)] = 1
    np.subtract.at(change, np.minimum(after, np.searchsorted(place, reach)), 1)
    held = np.cumsum(change)[: len(place)]
    texts = np.unique(owner)
    best = np.maximum.reduceat(held, np.searchsorted(owner, texts))
    return texts[best >= needed], best[best >= needed]


def _scanner(phrases: dict[str, str], templates: list[Template]):
    split = [(label, words_of(phrase)) for phrase, label in phrases.items()]
    known = sorted({w for _, words in split for w in words} | {w for t in templates for w in t.words})
    number = {w: i for i, w in enumerate(known)}
    coded = [(label, np.array([number[w] for w in words])) for label, words in split]
    ranks_of = []
    for template in templates:
        ranks = np.full(len(known) + 1, -1, np.int64)  # the last entry serves unknown words
        ranks[[number[w] for w in template.words]] = np.arange(len(template.words))
        ranks_of.append(ranks)

    def run(batches):
        vocabulary = pa.array(known, pa.large_binary())
        for batch in batches:
            whole = [t or "" for t in batch.column("_text").to_pylist()]
            n_words, n_base = np.zeros(len(whole), np.int64), np.zeros(len(whole), np.int64)
            first, last = np.full(len(whole), np.iinfo(np.int64).max), np.full(len(whole), -1)
            score = np.zeros(len(whole))
            base, more = [set() for _ in whole], [set() for _ in whole]
            for a, b in slices(whole):
                words, starts = split_words(whole[a:b])
                at = pc.index_in(words, value_set=vocabulary).fill_null(len(known)).to_numpy().astype(np.int64)
                n_words[a:b] = np.diff(starts)
                owner = np.repeat(np.arange(b - a), np.diff(starts))
                for label, phrase in coded:
                    places = phrase_places(at, owner, phrase)
                    texts = owner[places]
                    np.add.at(n_base, a + texts, 1)
                    np.minimum.at(first, a + texts, places - starts[texts])
                    np.maximum.at(last, a + texts, places - starts[texts])
                    for i in np.unique(texts).tolist():
                        base[a + i].add(label)
                for template, ranks in zip(templates, ranks_of):
                    texts, held = best_blocks(template, ranks[at], starts)
                    np.maximum.at(score, a + texts, held / len(template.words))
                    for i in texts.tolist():
                        more[a + i].add(template.label)
            none = n_base == 0
            columns = [
                batch.column("_id"), pa.array(n_words), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none),
                pa.array([",".join(sorted(x)) for x in base], pa.string()),
                pa.array([",".join(sorted(x | y)) for x, y in zip(base, more)], pa.string()),
                pa.array(np.where(none, score, 1.0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", *OUTPUT])

    return run


OUTPUT = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """(id_col, n_words, n_base, first_word, last_word, base_labels, labels, score) for each row of ``docs``.

    ``n_base`` counts all places of the exact phrases; ``first_word`` and ``last_word`` are the first and last
    place's first word, from 0, or NULL. ``labels`` adds those of templates of whose distinct words a block holds at
    least ``threshold``; ``score`` is the largest such share, 1 if a phrase was found and 0 without any label.
    Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case. NULL and empty texts have no
    words and no labels. Equal rows give equal results. Other columns are dropped.
    """
    ordered = order_templates(docs, templates, threshold, text_col)
    given = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    kind = given.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return given.mapInArrow(_scanner(phrases, ordered), schema).withColumnRenamed("_id", id_col)
