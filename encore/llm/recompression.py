"""Recompression of word sequences: equal stretches of text get equal symbols inside.

Rounds name runs of one symbol and pairs of neighbours. A hash splits all symbols into
left and right ones, and a left symbol joins the right one after it. Names are hashes of what they
stand for, so they agree in all texts and all tasks without any exchange. Which symbols arise inside a
stretch depends on the stretch alone, except near its ends; each symbol carries the range of
words that decided on it, so it is known exactly where it must appear again if the text does.
"""

from __future__ import annotations

import numpy as np

from encore.llm.text import mix

ROUNDS = 6
RUN_EVERY = 3  # runs are named in every third round: that costs all symbols a neighbour on both sides
FAR = 1 << 40


class Level:
    """Symbols in text order: ``name``, the words they cover, and the words they depend on (both ends inclusive)."""

    def __init__(self, name, first, last, low, high):
        self.name, self.first, self.last, self.low, self.high = name, first, last, low, high

    def merged(self, joins: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Level:
        """Each symbol together with those after it that ``joins`` marks; extents are the widest of the members."""
        heads = np.flatnonzero(~joins)
        tails = np.append(heads[1:], len(joins)) - 1
        return Level(name[heads], self.first[heads], self.last[tails], low[heads], high[tails])


def levels(words: np.ndarray, text_starts: np.ndarray, rounds: int = ROUNDS) -> list[Level]:
    """The symbols after each round; the first entry has the words themselves.

    ``text_starts`` has the first word of each text and the end of all. Texts never share a symbol,
    and what depends on where a text begins or ends depends on words that no stretch contains.
    """
    n = len(words)
    at = np.arange(n, dtype=np.int64)
    now = Level(mix(words), at, at, at, at)
    found = [now]
    opening = np.zeros(n + 1, bool)
    opening[text_starts] = True
    for turn in range(rounds):
        for runs in (True, False) if turn % RUN_EVERY == 0 else (False,):
            size = len(now.name)
            if size < 2:
                return found
            border = opening[now.first[1:]]  # between a symbol and the next one
            before = np.append(-FAR, np.where(border, -FAR, now.low[:-1]))
            after = np.append(np.where(border, FAR, now.high[1:]), FAR)
            joins = np.zeros(size, bool)
            name = now.name.copy()
            if runs:
                # every symbol looks at both neighbours, as one more of its kind would lengthen the run
                joins[1:] = (now.name[:-1] == now.name[1:]) & ~border
                heads = np.flatnonzero(~joins)
                count = np.diff(np.append(heads, size))
                long_ = heads[count > 1]
                name[long_] = mix(name[long_] * np.uint64(3) + count[count > 1].astype(np.uint64))
                now = now.merged(joins, name, before, after)
            else:
                # a left symbol looks at the next one, a right symbol at the one before
                left = mix(now.name + np.uint64(turn + 1)) & np.uint64(1) == 0
                joins[1:] = left[:-1] & ~left[1:] & ~border
                pair = np.flatnonzero(joins) - 1
                name[pair] = mix(now.name[pair] * np.uint64(5) + mix(now.name[pair + 1]))
                now = now.merged(joins, name, np.where(left, now.low, before), np.where(left, after, now.high))
        found.append(now)
    return found


def anchors(words: np.ndarray, text_starts: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """For the window of words at each position, a symbol that every equal window has at the same place.

    It is the first symbol of the highest level that depends on no word outside the window; at worst,
    the window's first word. Also returned: where that symbol stands, as in periodic text the next
    window's anchor can be another symbol of the same name. Positions whose window runs over the
    end of the text get an anchor too, which callers ignore.
    """
    n = len(words)
    at = np.arange(n, dtype=np.int64)
    out, place = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    open_ = np.ones(n, bool)
    found = levels(words, text_starts, rounds)
    top = found[-1]
    if len(top.name) > 1:
        # two neighbours together are rarer than one; they serve wherever a window holds both
        both = mix(top.name[:-1] * np.uint64(7) + mix(top.name[1:]))
        found.append(Level(both, top.first[:-1], top.last[1:], top.low[:-1], top.high[1:]))
    for number, level in reversed(list(enumerate(found))):
        # extents grow with the position once those that reach out of the text are put aside
        inside = (level.low >= 0) & (level.high < n) & (level.high - level.low < window)
        low, high, name = level.low[inside], level.high[inside], level.name[inside]
        if not len(low):
            continue
        steps = np.bincount(low + 1, minlength=n + 1)[: n]
        first = np.cumsum(steps)  # the first symbol with low >= position
        first_ok = np.minimum(first, len(low) - 1)
        fits = open_ & (first < len(low)) & (high[first_ok] < at + window)
        out[fits] = mix(name[first_ok[fits]] + np.uint64(number))
        place[fits] = level.first[inside][first_ok[fits]]
        open_ &= ~fits
        if not open_.any():
            break
    return out, place
