"""A byte-level BPE vocabulary read from a ``tokenizers`` file, and its split into pieces.

The split follows the usual pattern of such vocabularies: contractions, then letters, digits or
other signs with one space before them, then white space that leaves its last character to what
follows. BPE merges never cross the borders of these pieces.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from array import array

import numpy as np
import tiktoken

from encore.llm.text import Texts, group_equal, ragged, worker_cache

LETTER, DIGIT, SPACE, OTHER = 0, 1, 2, 3
# code points that count as white space in the split pattern
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the file's vocabulary, to that byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Token bytes to ids, merges by rank, and special strings with their ids."""

    def __init__(self, text: str):
        spec = json.loads(text)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        of = byte_letters()
        raw = lambda token: bytes(of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}

    def all_ids(self) -> list[int]:
        return [*self.ids.values(), *self.special.values()]


def classes() -> np.ndarray:
    """The class of every code point."""

    def build() -> np.ndarray:
        kind = {"L": LETTER, "N": DIGIT}
        table = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
        table[WHITE_SPACE] = SPACE
        return table

    return worker_cache("classes", build)


def split_special(texts: list[str], special: dict[str, int]) -> tuple[list[str], np.ndarray, dict[int, int]]:
    """Texts cut around special strings: the parts, each part's text, and ids of the special parts."""
    parts, owner, ids = [], [], {}
    for i, text in enumerate(texts):
        rest = 0
        while True:
            found = min(((p, -len(s), s) for s in special if (p := text.find(s, rest)) >= 0), default=None)
            if not found:
                break
            at, _, token = found
            parts += [text[rest:at], token]
            owner += [i, i]
            ids[len(parts) - 1] = special[token]
            rest = at + len(token)
        parts.append(text[rest:] if rest else text)
        owner.append(i)
    return parts, np.array(owner, np.int64), ids


def piece_starts(texts: Texts) -> np.ndarray:
    """A flag for every position where a piece begins. Every text begins one."""
    points, n = texts.points, len(texts.points)
    if not n:
        return np.zeros(0, bool)
    kind = classes()[points]
    edge = np.zeros(n + 1, bool)
    edge[texts.starts] = True
    white = kind == SPACE
    before = np.empty(n, np.uint8)
    before[0], before[1:] = 9, kind[:-1]
    before[edge[:-1]] = 9
    blank = np.zeros(n, bool)
    blank[1:] = points[:-1] == 32
    follows = np.zeros(n, bool)  # something other than white space follows in the same text
    follows[:-1] = ~white[1:] & ~edge[1:-1]
    start = np.where(white, (before != SPACE) | follows, (before != kind) & ~((before == SPACE) & blank))
    quote = np.flatnonzero(start & (points == 39))
    if len(quote):
        end = texts.starts[np.searchsorted(texts.starts, quote, "right")]
        for q, stop in zip(quote.tolist(), end.tolist()):
            tail = texts.joined[q + 1 : min(q + 3, stop)]
            size = 2 if tail[:1] and tail[0] in "stmd" else 3 if tail in ("re", "ve", "ll") else 0
            if size:
                start[q + 1 : q + size] = False
                if q + size < n:
                    # white space after a contraction keeps the rule of any white space run
                    start[q + size] = True
    return start


class Encoder:
    """Token ids of whole texts. Each distinct piece is merged once and its ids are remembered."""

    MAX_KNOWN = 300_000

    def __init__(self, vocabulary: Vocabulary):
        ranks = [vocabulary.ids[a + b] for a, b in vocabulary.merges]
        if ranks != sorted(ranks):
            raise ValueError("token ids must be in the order of the merges")
        self.special = vocabulary.special
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=vocabulary.ids, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one text after the other, and each text's first position with the end of all.

        Special strings inside a text become their own id, as the ``tokenizers`` library does by default.
        """
        parts, owner, special = split_special(texts, self.special)
        for at in special:
            parts[at] = "."  # one piece, which gets the special id below
        joined = Texts(parts)
        begins = np.flatnonzero(piece_starts(joined))
        ends = np.append(begins[1:], len(joined.points))[: len(begins)]
        sample, group = group_equal(joined.hashes(begins, ends))
        if len(self.known) > self.MAX_KNOWN:
            self.known.clear()
        found = []
        for a, b in zip(begins[sample].tolist(), ends[sample].tolist()):
            piece = joined.joined[a:b]
            ids = self.known.get(piece)
            if ids is None:
                ids = self.known[piece] = array("I", self.merge(piece)).tobytes()
            found.append(ids)
        for part, token in special.items():
            group[np.searchsorted(begins, joined.starts[part])] = len(found)
            found.append(array("I", [token]).tobytes())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = np.cumsum(sizes) - sizes
        ids = np.frombuffer(b"".join(found), np.uint32)[ragged(places[group], sizes[group])]
        per_piece = np.zeros(len(group) + 1, np.int64)
        np.cumsum(sizes[group], out=per_piece[1:])
        ends_of_parts = per_piece[np.searchsorted(begins, joined.starts[1:])]
        starts = np.zeros(len(texts) + 1, np.int64)
        starts[owner + 1] = ends_of_parts  # the last part of a text is written last
        return ids, starts
