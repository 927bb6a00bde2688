"""Document fingerprints that follow edit distance: Order MinHash.

A text's k-mers are numbered by occurrence, so repeats count. Hashes deal them into buckets; in each
bucket the smallest few are selected, put back into the order of the text and hashed together. An
entry of the signature thus survives only if the same k-mers are there in the same order, which a
plain MinHash cannot see. The share of equal entries tells how much of two texts is common to both.
"""

from __future__ import annotations

import numpy as np

from encore.llm.text import SLICE_CHARS, Texts, mix, slices

ENTRIES = 64
SELECTED = 2
KMER = 8
MAX_TEXTS = 2048  # texts handled at once, so that text, hash and position fit one sorting key


def signatures(texts: list[str]) -> np.ndarray:
    """One row of 32-bit entries for each text; 0 marks a bucket without k-mers.

    K-mers at the end of a text are shorter, so that every character begins one and short texts have
    signatures too. An empty text has zeros only. A text's signature does not depend on the others.
    """
    parts = [_signatures(texts[a:b]) for i in range(0, len(texts), MAX_TEXTS) for a, b in _shifted(texts, i)]
    return np.concatenate(parts) if parts else np.zeros((0, ENTRIES), np.uint32)


def _shifted(texts: list[str], start: int):
    for a, b in slices(texts[start : start + MAX_TEXTS]):
        yield start + a, start + b


def _signatures(texts: list[str]) -> np.ndarray:
    """Signatures of at most MAX_TEXTS texts with SLICE_CHARS characters in all, or of one longer text."""
    joined = Texts(texts)
    n = len(joined.points)
    out = np.zeros((len(texts), ENTRIES), np.uint32)
    if not n:
        return out
    sizes = np.diff(joined.starts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    at = np.arange(n)
    kmer = joined.hashes(at, np.minimum(at + KMER, np.repeat(joined.starts[1:], sizes)))
    # sorting keys: text, then hash, then position. A longer text needs no number, and its own length decides on the rest
    alone = n > SLICE_CHARS
    text_bits = 0 if alone else (MAX_TEXTS - 1).bit_length()
    place_bits = (n - 1).bit_length() if alone else (SLICE_CHARS - 1).bit_length()
    low, cut = np.uint64(place_bits), np.uint64(text_bits + place_bits)
    place = np.uint64((1 << place_bits) - 1)
    number = np.zeros(n, np.uint64) if alone else owner << np.uint64(64 - text_bits)

    def ordered(h: np.ndarray) -> np.ndarray:
        return np.sort(number | (h >> cut) << low | at.astype(np.uint64))

    by_kmer = ordered(kmer)
    same = np.zeros(n, bool)
    same[1:] = by_kmer[1:] >> low == by_kmer[:-1] >> low
    where = (by_kmer & place).astype(np.int64)
    head = np.maximum.accumulate(np.where(same, 0, at))
    repeat = np.flatnonzero(same)  # first occurrences, which are most, keep their hash
    kmer[where[repeat]] = mix(kmer[where[repeat]] + (repeat - head[repeat]).astype(np.uint64))

    by_hash = ordered(mix(kmer))
    where = (by_hash & place).astype(np.int64)
    bucket = (by_hash >> np.uint64(64 - text_bits - ENTRIES.bit_length() + 1)).astype(np.int64)
    if alone:
        bucket += int(owner[0]) * ENTRIES  # empty texts may stand before it
    new = np.ones(n, bool)
    new[1:] = bucket[1:] != bucket[:-1]
    first = np.flatnonzero(new)
    room = np.diff(np.append(first, n))
    chosen = np.stack([np.where(room > i, where[np.minimum(first + i, n - 1)], n) for i in range(SELECTED)], axis=1)
    chosen.sort(axis=1)
    value = np.append(kmer, np.uint64(0))[chosen]
    entry = np.zeros(len(first), np.uint64)
    for i in range(SELECTED):
        entry = mix(entry * np.uint64(31) + value[:, i])
    out.reshape(-1)[bucket[first]] = np.maximum((entry >> np.uint64(32)).astype(np.uint32), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The part of two texts that is common to both, from 0 to 1; 1 for two empty texts.

    An entry is equal if all its selected k-mers are, so the share of equal entries is about the k-mers'
    Jaccard similarity j to the power of their number; a common part p of both texts gives j = p / (2 - p).
    """
    used = ((a != 0) | (b != 0)).sum(axis=1)
    equal = np.where(used == 0, 1.0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(used, 1))
    j = equal ** (1 / SELECTED)
    return 2 * j / (1 + j)


def as_text(signature: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in signature.astype(">u4")]
