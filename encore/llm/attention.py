"""A small causal self-attention model over subword ids, with its training, in numpy.

Texts are read in blocks of 16 tokens. The tokens of a block attend to themselves, to those before them
in the block and to the whole block before, so context windows of 32 tokens overlap by half and
each token is scored once. The last token and what attention finds decide how a few fixed distributions over the
vocabulary are mixed into the next token's. That keeps the output exact without a softmax over
the vocabulary at every token.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
WIDTH = 16
EXPERTS = 32
SPREAD = 1e-6  # share of each distribution that all tokens get evenly, so that none is impossible


def initial(vocabulary: int, frequencies: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Random parameters; all mixed distributions start near the given token frequencies.

    A row of ``inputs`` is a token's query, key, value and pull on the mixture.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
    return {
        "inputs": draw(vocabulary, 3 * WIDTH + EXPERTS, scale=0.5), "near": np.zeros((BLOCK, 2 * BLOCK), np.float32), "seen": draw(WIDTH, EXPERTS),
        "tokens": np.log(frequencies.astype(np.float32))[:, None] + draw(vocabulary, EXPERTS, scale=0.5),
    }


def blocks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of the given lengths laid out in whole blocks: each text's first position, and which blocks begin one."""
    count = -(-lengths // BLOCK)
    first = np.cumsum(count) - count
    opening = np.zeros(int(count.sum()), bool)
    opening[first[count > 0]] = True
    return first * BLOCK, opening


_AHEAD = np.where(np.arange(2 * BLOCK) > np.arange(BLOCK)[:, None] + BLOCK, np.float32(-1e9), np.float32(0))


def _before(x: np.ndarray) -> np.ndarray:
    """Each block with the one before it; the first has zeros there."""
    return np.concatenate([np.concatenate([np.zeros_like(x[:1]), x[:-1]]), x], axis=1)


def _shares(x: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place; values stay far from where exponentials overflow."""
    np.exp(np.minimum(x, 60, out=x), out=x)
    x /= x @ np.ones((x.shape[-1], 1), x.dtype)
    return x


def forward(p: dict, ids: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, ...]:
    """Mixing weights of the next token's distribution at every position, then what training needs."""
    rows = p["inputs"][ids]
    cells = rows[:, : 3 * WIDTH].reshape(-1, BLOCK, 3 * WIDTH)
    q, k, v = (np.ascontiguousarray(a) for a in np.split(cells, 3, axis=2))
    q *= np.float32(WIDTH**-0.5)
    keys, values = _before(k), _before(v)
    score = q @ keys.transpose(0, 2, 1)
    score += p["near"] + _AHEAD
    score[opening, :, :BLOCK] = -1e9
    attend = _shares(score)
    seen = (attend @ values).reshape(-1, WIDTH)
    mixing = seen @ p["seen"]
    mixing += rows[:, 3 * WIDTH :]
    return _shares(mixing), q, keys, values, attend, seen


def distributions(p: dict) -> np.ndarray:
    """The mixed distributions, one for each column."""
    table = np.exp(p["tokens"] - p["tokens"].max(axis=0))
    table /= table.sum(axis=0)
    return table


def log_probabilities(p: dict, ids: np.ndarray, following: np.ndarray, opening: np.ndarray, step: int = 256) -> np.ndarray:
    """log10 of the probability of each position's following token."""
    table = distributions(p)
    table = table * (1 - SPREAD) + SPREAD / len(table)
    out = np.empty(len(ids), table.dtype)
    for a in range(0, len(opening), step):
        lead = min(a, 1)  # one block of context before the first one
        span = slice((a - lead) * BLOCK, (a + step) * BLOCK)
        first = opening[a - lead : a + step].copy()
        first[0] = True
        mixing = forward(p, ids[span], first)[0]
        out[a * BLOCK : (a + step) * BLOCK] = np.einsum("ij,ij->i", mixing, table[following[span]])[lead * BLOCK :]
    return np.log10(out)


def _sum_by(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``index`` and the sums of their rows."""
    order = np.argsort(index, kind="stable")
    ranked = index[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[first], np.add.reduceat(rows[order], first, axis=0)


def gradients(p: dict, ids: np.ndarray, following: np.ndarray, opening: np.ndarray, counts: np.ndarray) -> dict:
    """Of the mean negative log-likelihood over the positions where ``counts`` is true.

    That of ``inputs`` is (tokens, rows), as most tokens are absent from ``ids``.
    """
    mixing, q, keys, values, attend, seen = forward(p, ids, opening)
    table = distributions(p)
    part = mixing * table[following]
    weight = (counts / max(1, counts.sum())).astype(part.dtype)[:, None]
    part *= weight / (part @ np.ones((EXPERTS, 1), part.dtype))
    table *= part.sum(axis=0)
    met, sums = _sum_by(following, part)
    table[met] -= sums
    d_mixing = mixing * weight
    d_mixing -= part
    d_seen = (d_mixing @ p["seen"].T).reshape(-1, BLOCK, WIDTH)
    d_values = attend.transpose(0, 2, 1) @ d_seen
    d_score = d_seen @ values.transpose(0, 2, 1)
    d_score -= np.einsum("ijk,ijk->ij", d_score, attend)[:, :, None]
    d_score *= attend
    d_query, d_keys = d_score @ keys * np.float32(WIDTH**-0.5), d_score.transpose(0, 2, 1) @ q

    def home(d: np.ndarray) -> np.ndarray:
        """Gradients of a block and of its copy before the next block."""
        own = d[:, BLOCK:].copy()
        own[:-1] += d[1:, :BLOCK]
        return own.reshape(-1, WIDTH)

    rows = np.concatenate([d_query.reshape(-1, WIDTH), home(d_keys), home(d_values), d_mixing], axis=1)
    return {"tokens": table, "seen": seen.T @ d_mixing, "near": d_score.sum(axis=0), "inputs": _sum_by(ids, rows)}


def train(p: dict, ids: np.ndarray, following: np.ndarray, opening: np.ndarray, counts: np.ndarray, rate: float, seed: int, batch: int = 256) -> dict[str, np.ndarray]:
    """One pass of Adam over runs of ``batch`` blocks in random order; a token's inputs move when it occurs."""
    p = {k: v.copy() for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    starts = np.random.default_rng(seed).permutation(np.arange(0, len(opening), batch))
    for step, start in enumerate(starts, 1):
        span = slice(start * BLOCK, (start + batch) * BLOCK)
        first = opening[start : start + batch].copy()
        first[0] = True
        pace = np.float32(rate * min(1, 2 - 2 * (step - 1) / len(starts)) / (1 - 0.9**step) * (1 - 0.98**step) ** 0.5)
        for name, g in gradients(p, ids[span], following[span], first, counts[span]).items():
            rows, g = g if name == "inputs" else (slice(None), g)
            m, s = mean[name][rows], square[name][rows]
            m += np.float32(0.1) * (g - m)
            g *= g
            g -= s
            g *= np.float32(0.02)
            s += g
            mean[name][rows], square[name][rows] = m, s
            np.sqrt(s, out=g)
            g += np.float32(1e-8)
            np.divide(m, g, out=g)
            g *= pace
            p[name][rows] -= g
    return p
