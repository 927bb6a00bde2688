"""Vectors for users whom a fitted implicit-feedback model lacks, without a refit.

With the track vectors fixed, each user's vector is the solution of a small non-negative least-squares
problem. Its matrix is a sum over the user's tracks. Tasks add up stretches of a user's rows, and those sums are
added up again, so the rows of a user with very many tracks need not come together in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.vectors import is_finite_vector
from encore.sources.plays import valid_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nnls_normal(a: np.ndarray, b: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """Minimise 0.5 x'Ax - b'x subject to x >= 0 for symmetric positive definite A (Lawson-Hanson)."""
    n = len(b)
    x = np.zeros(n)
    passive = np.zeros(n, dtype=bool)
    scale = max(1.0, float(np.abs(b).max()) if n else 1.0)
    w = b - a @ x
    for _ in range(10 * n + 10):
        free = ~passive
        if not free.any() or w[free].max() <= tol * scale:
            break
        j = int(np.argmax(np.where(free, w, -np.inf)))
        passive[j] = True
        for _inner in range(10 * n + 10):
            z = np.zeros(n)
            idx = np.flatnonzero(passive)
            z[idx] = np.linalg.solve(a[np.ix_(idx, idx)], b[idx])
            if (z[idx] > 0).all():
                x = z
                break
            bad = passive & (z <= 0)
            step = np.min(x[bad] / (x[bad] - z[bad]))
            x = x + step * (z - x)
            passive &= x > tol * scale
            x[~passive] = 0.0
        w = b - a @ x
    return x


def _products(batches):
    """The sum of yy' over the track vectors of each batch."""
    for pdf in batches:
        y = np.stack(pdf["features"]).astype(np.float64)
        yield pd.DataFrame({"_a": [(y.T @ y).ravel()]})


def _partial_sums(alpha: float):
    """What each run of rows of one user adds to that user's equations."""

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            y = np.stack(pdf["features"]).astype(np.float64)
            extra = alpha * pdf["_r"].to_numpy(np.float64)
            users = pdf["user_id"].to_numpy()
            bounds = np.flatnonzero(np.append(np.append(True, users[1:] != users[:-1]), True))
            out = []
            for i, j in zip(bounds[:-1], bounds[1:]):
                weighted = extra[i:j, None] * y[i:j]
                out.append((users[i], (weighted.T @ y[i:j]).ravel(), (weighted + y[i:j]).sum(axis=0), (extra[i:j] + 1).sum(), j - i))
            yield pd.DataFrame(out, columns=["user_id", "_a", "_b", "_w", "_n"])

    return run


def _solver(gram: np.ndarray, reg: float):
    rank = len(gram)

    def solve(batches):
        for pdf in batches:
            features, losses = [], []
            for a_flat, b, weight, n in zip(pdf["_a"], pdf["_b"], pdf["_w"], pdf["n_tracks"]):
                a = gram + np.asarray(a_flat).reshape(rank, rank) + reg * n * np.eye(rank)
                x = nnls_normal(a, np.asarray(b))
                features.append(x.astype(np.float32))
                losses.append(x @ a @ x - 2 * x @ b + weight)
            yield pd.DataFrame({"user_id": pdf["user_id"], "n_tracks": pdf["n_tracks"], "features": features, "loss": losses})

    return solve


def fold_in(plays: DataFrame, track_factors: DataFrame, reg_param: float = 0.1, alpha: float = 10.0) -> DataFrame:
    """(user_id, n_tracks, features, loss) for every user with a valid play of a track that has a vector.

    ``features`` minimises, without negative elements, the sum over all track vectors y of ``c (p - x.y)^2`` plus
    ``reg_param * n_tracks * |x|^2``: p is 1 and c is ``1 + alpha r`` for tracks played r times in all, otherwise p is 0
    and c is 1. ``loss`` is that minimum. Track vectors with a NaN or infinite element are left out.
    """
    schema = "user_id string, n_tracks bigint, features array<float>, loss double"
    vectors = track_factors.where(is_finite_vector("features")).select("track_id", "features")
    if vectors.isEmpty():
        return plays.sparkSession.createDataFrame([], schema)
    add_up = lambda c: Summarizer.sum(array_to_vector(c))
    gram = vectors.mapInPandas(_products, "_a array<double>").agg(add_up("_a").alias("_s")).first()["_s"].toArray()
    rank = int(len(gram) ** 0.5)
    pairs = valid_rows(plays).groupBy("user_id", "track_id").agg(F.sum("count").alias("_r")).join(vectors, "track_id")
    # rows of one user come together where that is even; a user with very many may be split, as sums add up again below
    sums = pairs.select("user_id", "_r", "features").hint("rebalance", "user_id").sortWithinPartitions("user_id")
    sums = sums.mapInPandas(_partial_sums(float(alpha)), "user_id string, _a array<double>, _b array<double>, _w double, _n bigint")
    users = sums.groupBy("user_id").agg(add_up("_a").alias("_a"), add_up("_b").alias("_b"), F.sum("_w").alias("_w"), F.sum("_n").alias("n_tracks"))
    ready = users.select("user_id", vector_to_array("_a").alias("_a"), vector_to_array("_b").alias("_b"), "_w", "n_tracks")
    return ready.mapInPandas(_solver(gram.reshape(rank, rank), float(reg_param)), schema)
