"""Look-ups around one user or one key set: history, unheard tracks, set differences, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heaviest_user(plays: DataFrame) -> DataFrame:
    """One-row DataFrame (user_id) of the user with the most rows; ties go to the smallest id."""
    counts = plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(1).select("user_id")


def user_history(plays: DataFrame, user_id: str) -> DataFrame:
    """All rows of one user (exact match), repeats and NULL values included."""
    return plays.where(F.col("user_id") == F.lit(user_id)).select("track_id", "count")


def unheard_tracks(plays: DataFrame, user_id: str) -> DataFrame:
    """Distinct non-null tracks of the table that ``user_id`` has no row for."""
    catalog = plays.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    heard = plays.where(F.col("user_id") == F.lit(user_id)).select("track_id")
    return catalog.join(heard, "track_id", "left_anti")


def users_except(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct non-null users of ``left`` with no row in ``right``."""
    users = left.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(right.where(F.col("user_id").isNotNull()).select("user_id"), "user_id", "left_anti")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows for a quick look; the scan stops once n rows are found."""
    return df.limit(n)
