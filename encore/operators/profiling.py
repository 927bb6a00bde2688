"""Profiles of play tables: sizes, distributions, per-user and per-track summaries, data checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.numbering import number_rows
from encore.sources.plays import has_keys


def split_statistics(labeled: DataFrame) -> DataFrame:
    """Per split: all rows, distinct non-null users and tracks, min and max non-null count."""
    return labeled.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.min("count").alias("min_count"),
        F.max("count").alias("max_count"),
    )


def with_empty_splits(report: DataFrame, splits: tuple[str, ...]) -> DataFrame:
    """``report`` with a row for each split that has no rows: its counts are 0, everything else is NULL."""
    names = report.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    counts = {c: 0 for c in report.columns if c.startswith("n_")}
    return names.join(report, "split", "left").fillna(counts).select(*report.columns)


def play_count_distribution(labeled: DataFrame) -> DataFrame:
    """Rows per (split, count value); NULL counts form their own group."""
    return labeled.groupBy("split", "count").agg(F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_users(labeled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct users per split (relative standard deviation ``rsd``)."""
    return labeled.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def approx_count_quantiles(
    labeled: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Per split and probability q, a count value whose rank is within n/accuracy of q*n."""
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    agg = labeled.where(F.col("count").isNotNull()).groupBy("split").agg(
        F.percentile_approx("count", qs, accuracy).alias("_values")
    )
    return agg.select(
        "split",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("_i", "_qv"),
    ).select("split", F.col("_qv.q").alias("q"), F.col("_qv.value").cast("bigint").alias("value"))


def user_activity(plays: DataFrame) -> DataFrame:
    """Per non-null user: rows, distinct tracks, total and largest count."""
    return plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.sum("count").alias("total_plays"),
        F.max("count").alias("max_count"),
    )


def track_totals(plays: DataFrame) -> DataFrame:
    """Per non-null track: rows, distinct non-null listeners, sum of non-null counts."""
    return plays.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_listeners"),
        F.sum("count").alias("total_plays"),
    )


def _by_popularity() -> list[Column]:
    return [F.col("n_listeners").desc(), F.col("total_plays").desc_nulls_last(), F.col("track_id").asc()]


def most_popular(plays: DataFrame, k: int) -> DataFrame:
    """(rank, track_id): the first ``k`` tracks of :func:`track_popularity`, without ranking the rest."""
    first = track_totals(plays).orderBy(*_by_popularity()).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*_by_popularity())).alias("rank"), "track_id")


def track_popularity(plays: DataFrame) -> DataFrame:
    """Track totals ranked from 1 by listeners desc, total plays desc, track_id asc."""
    totals = track_totals(plays)
    return number_rows(totals, _by_popularity(), name="popularity_rank", start=1).select(
        "track_id", "n_rows", "n_listeners", "total_plays", "popularity_rank"
    )


def duplicate_pair_report(labeled: DataFrame) -> DataFrame:
    """(split, user, track) groups with two or more rows, and how their rows differ."""
    keyed = labeled.where(has_keys(labeled))
    # one row per group of identical rows, with its size
    identical = keyed.groupBy("split", "user_id", "track_id", "count", "__index_level_0__").agg(
        F.count(F.lit(1)).alias("_g")
    )
    return (
        identical.groupBy("split", "user_id", "track_id")
        .agg(
            F.sum("_g").alias("n_rows"),
            F.sum(F.col("_g") - 1).alias("n_exact_repeats"),
            F.count_distinct("count").alias("n_distinct_counts"),
            F.sum(F.col("count") * F.col("_g")).alias("total_count"),
        )
        .where(F.col("n_rows") >= 2)
    )


def cold_start_report(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Per held-out split: rows, null-key rows, and rows and users unknown to train."""
    users = train.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_ku", F.lit(True))
    tracks = train.where(F.col("track_id").isNotNull()).select("track_id").distinct().withColumn("_kt", F.lit(True))
    flagged = held_out.join(users, "user_id", "left").join(tracks, "track_id", "left")
    keyed = has_keys(flagged)
    cold_user = keyed & F.col("_ku").isNull()
    cold_track = keyed & F.col("_kt").isNull()
    return flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~keyed, 1)).alias("n_null_key"),
        F.count(F.when(cold_user, 1)).alias("n_cold_user"),
        F.count(F.when(cold_track, 1)).alias("n_cold_track"),
        F.count(F.when(cold_user | cold_track, 1)).alias("n_cold_either"),
        F.count_distinct(F.when(F.col("user_id").isNotNull() & F.col("_ku").isNull(), F.col("user_id"))).alias(
            "n_cold_users"
        ),
    )


def holdout_leak_report(train: DataFrame, validation: DataFrame, test: DataFrame) -> DataFrame:
    """Per held-out split: keyed rows, rows whose pair is in train, users, users in the other split."""
    pairs = train.where(has_keys(train)).select("user_id", "track_id").distinct().withColumn("_in_train", F.lit(True))

    def report(name: str, df: DataFrame, other: DataFrame) -> DataFrame:
        keyed = df.where(has_keys(df))
        other_users = other.where(has_keys(other)).select("user_id").distinct().withColumn("_in_other", F.lit(True))
        flagged = keyed.join(pairs, ["user_id", "track_id"], "left").join(other_users, "user_id", "left")
        return flagged.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.col("_in_train")).alias("n_pairs_in_train"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct(F.when(F.col("_in_other"), F.col("user_id"))).alias("n_users_in_other"),
        ).select(F.lit(name).alias("split"), "*")

    return report("validation", validation, test).unionByName(report("test", test, validation))
