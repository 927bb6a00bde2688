"""Scoring (user, track) rows with factor vectors, and rankings built from those scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.vectors import dot
from encore.operators.topk import top_k_inner_product


def score_pairs(plays: DataFrame, user_factors: DataFrame, track_factors: DataFrame) -> DataFrame:
    """Every input row with ``prediction`` = user vector . track vector (double), NaN if either is missing."""
    users = user_factors.select("user_id", F.col("features").alias("_uf"))
    tracks = track_factors.select("track_id", F.col("features").alias("_tf"))
    joined = plays.join(users, "user_id", "left").join(tracks, "track_id", "left")
    prediction = F.coalesce(dot("_uf", "_tf"), F.lit(float("nan")))
    return joined.select(*[c for c in plays.columns], prediction.alias("prediction"))


def top_scored_tracks(scored: DataFrame, n: int = 10) -> DataFrame:
    """(rank, track_id, best_score): tracks by their largest finite prediction, ties by track_id."""
    best = (
        scored.where(F.col("track_id").isNotNull() & ~F.isnan("prediction"))
        .groupBy("track_id")
        .agg(F.max("prediction").alias("best_score"))
    )
    # orderBy + limit runs as a per-partition top-n followed by a merge of n rows per partition
    top = best.orderBy(F.col("best_score").desc(), F.col("track_id").asc()).limit(n)
    w = Window.orderBy(F.col("best_score").desc(), F.col("track_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "track_id", "best_score")


def recommend(
    users: DataFrame,
    user_factors: DataFrame,
    track_factors: DataFrame,
    k: int = 500,
    exclude_seen: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """(user_id, rank, track_id, score): top-k tracks by inner product for the given users.

    ``users`` is any table with a user_id column; users without a vector get no rows.
    ``exclude_seen`` (user_id, track_id) pairs are removed before the cut. With ``truth``, pairs too, a column
    ``hit`` tells which recommendations are among them.
    """
    wanted = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    queries = user_factors.join(wanted, "user_id", "left_semi")
    found = top_k_inner_product(queries, track_factors, k, "user_id", "track_id", exclude=exclude_seen, mark=truth)
    return found.withColumnRenamed("marked", "hit")
