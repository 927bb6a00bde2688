"""Array views of many texts at once: code points, words, hashes of spans.

A Python task receives texts in Arrow batches. Looping over characters or words there would cost
far more than the work itself, so texts are joined into one array of code points and handled with
whole-array steps, a bounded slice at a time.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np

SLICE_CHARS = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def worker_cache(name: str, build: Callable[[], object]) -> object:
    """An object built once in a Python worker process and kept for its later tasks."""
    store = sys.modules.setdefault("_encore_worker_cache", types.ModuleType("_encore_worker_cache"))
    if name not in store.__dict__:
        store.__dict__[name] = build()
    return store.__dict__[name]


def slices(texts: list[str], size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``size`` characters each; a longer text stands alone."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result can serve as a hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step and of its inverse, modulo 2**64."""

    def run(step: int, size: int) -> np.ndarray:
        out = np.full(size, step, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    have = worker_cache("powers", lambda: [np.empty(0, np.uint64)] * 2)
    if len(have[0]) < n:
        size = max(n, SLICE_CHARS + 1)
        have[:] = [run(_STEP, size), run(pow(_STEP, -1, 1 << 64), size)]
    return have[0], have[1]


def lowered(text: str) -> str:
    """A to Z in lower case, everything else unchanged."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class Texts:
    """Texts joined end to end. ``starts`` has each text's first position, and the end of all."""

    def __init__(self, texts: list[str]):
        self.joined = "".join(texts)
        self.points = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=self.starts[1:])
        self._sums = None

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of characters other than ASCII white space, and each text's first word."""
        n = len(self.points)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~((self.points == 32) | ((self.points - np.uint32(9)) <= 4))
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cut = self.starts[1:-1]
        cut = cut[(cut > 0) & (cut < n)]
        first[cut] = inside[1:-1][cut]
        last[cut - 1] = inside[1:-1][cut - 1]
        begins = np.flatnonzero(first)
        return begins, np.flatnonzero(last) + 1, np.searchsorted(begins, self.starts)

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal spans have equal hashes wherever they stand."""
        up, down = _powers(len(self.points) + 1)
        if self._sums is None:
            x = (self.points.astype(np.uint64) + np.uint64(77)) * np.uint64(0xC2B2AE3D27D4EB4F)
            x ^= x >> np.uint64(31)
            x *= up[: len(x)]
            self._sums = np.zeros(len(x) + 1, np.uint64)
            np.cumsum(x, out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def group_equal(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position for each distinct hash, and for every hash the number of its group.

    A sort of hash and position packed in one integer; when two hashes share their upper bits,
    a value may get several groups, which callers accept.
    """
    n = len(h)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.uint64((1 << max(1, int(n - 1).bit_length())) - 1)
    at = (np.sort((h & ~low) | np.arange(n, dtype=np.uint64)) & low).astype(np.int64)
    ordered = h[at]
    new = np.ones(n, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    group = np.empty(n, np.int64)
    group[at] = np.cumsum(new) - 1
    return at[new], group


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions begin, begin + 1, ... of every span, one span after the other."""
    total = int(lengths.sum())
    shift = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


def span_hashes(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of words; equal spans have equal hashes wherever they stand."""
    up, down = _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words) * up[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of the ``window`` words from each position on; those that run over the end have no meaning."""
    at = np.arange(len(words))
    return span_hashes(words, at, np.minimum(at + window, len(words)))
