"""Factor models: optimality of the fitted user vectors, and quality on planted clusters."""

from __future__ import annotations

import hashlib
import threading
import time
from dataclasses import replace

import numpy as np
from encore.operators.fold_in import fold_in
from encore.plans import factor_jobs
from encore.sources.factors import read_track_factors, read_user_factors
from encore.sources.plays import PLAY_SCHEMA, read_split


def u(salt: str, *keys) -> float:
    h = hashlib.md5("|".join([salt, *map(str, keys)]).encode()).hexdigest()[:8]
    return int(h, 16) / 4294967296.0


def planted_rows():
    rows = []
    for user in range(200):
        for track in range(100):
            if user % 4 == track % 4 and u("keep:42", user, track) < 0.6 and u("split:42", user, track) < 0.8:
                rows.append((f"u{user}", 1 + (user + track) % 5, f"t{track}", len(rows)))
    return rows


def implicit_residual(rows, users, tracks, cfg):
    """Largest relative residual of the normal equations on positive elements, and KKT violations."""
    y = {k: np.asarray(v, dtype=np.float64) for k, v in tracks.items()}
    gram = sum(np.outer(v, v) for v in y.values())
    by_user: dict[str, dict[str, list[float]]] = {}
    for uid, count, tid, _ in rows:
        by_user.setdefault(uid, {}).setdefault(tid, []).append(count)
    worst, violations = 0.0, 0
    for uid, pairs in by_user.items():
        x = np.asarray(users[uid], dtype=np.float64)
        a, b, n = gram.copy(), np.zeros(cfg.rank), 0
        for tid, counts in pairs.items():
            c = 1 + cfg.alpha * np.abs(np.asarray(counts, dtype=np.float64))
            a += (c - 1).sum() * np.outer(y[tid], y[tid])
            b += c[np.asarray(counts) > 0].sum() * y[tid]
            n += (np.asarray(counts) > 0).sum()
        a += cfg.reg_param * n * np.eye(cfg.rank)
        grad = a @ x - b
        pos = x > 0
        if pos.any():
            worst = max(worst, np.linalg.norm(grad[pos]) / max(np.linalg.norm(b), 1e-12))
        violations += int((grad[~pos] < -1e-4 * max(1.0, np.linalg.norm(b))).any())
    return worst, violations


def test_folded_in_vectors_minimise_the_loss(spark, sf0001):
    found = {r.user_id: r for r in factor_jobs.fold_in_users(spark, sf0001).collect()}
    tracks = {r.track_id: np.asarray(r.features, np.float64) for r in read_track_factors(spark, sf0001).collect()}
    known = {r.user_id for r in read_user_factors(spark, sf0001).collect()}
    counts: dict[str, dict[str, int]] = {}
    for r in read_split(spark, sf0001, "train").distinct().collect():
        if r.user_id is not None and r.user_id not in known and (r["count"] or 0) >= 1 and r.track_id in tracks:
            of_user = counts.setdefault(r.user_id, {})
            of_user[r.track_id] = of_user.get(r.track_id, 0) + r["count"]
    assert found.keys() == counts.keys() and found
    y = np.stack(list(tracks.values()))
    for user, plays in counts.items():
        p = np.array([t in plays for t in tracks])
        c = np.array([1 + 10 * plays.get(t, 0) for t in tracks])
        x = np.asarray(found[user].features, np.float64)
        slope = lambda v: -2 * ((c * (p - y @ v))[:, None] * y).sum(0) + 0.2 * len(plays) * v
        gradient, scale = slope(x), np.linalg.norm(slope(0 * x))
        assert (x >= 0).all() and (np.abs(gradient[x > 0]) <= 1e-4 * scale).all() and (gradient >= -1e-4 * scale).all()
        assert found[user].n_tracks == len(plays)
        assert np.isclose(found[user].loss, (c * (p - y @ x) ** 2).sum() + 0.1 * len(plays) * x @ x, rtol=1e-5)


def test_folding_in_without_tracks_or_plays(spark, sf0001):
    tracks = read_track_factors(spark, sf0001)
    plays = spark.createDataFrame([("u", 0, "t", 1), (None, 2, "t", 2), ("u", 3, None, 3)], PLAY_SCHEMA)
    assert fold_in(plays, tracks).collect() == [] == fold_in(plays, tracks.limit(0)).collect()
