"""Row filters and de-duplication of play tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.plays import valid_rows


def filter_play_count(plays: DataFrame, min_count: int | None = None, max_count: int | None = 1) -> DataFrame:
    """Rows with a non-null count inside the given bounds (either bound may be None).

    The default keeps only counts of at most 1, which includes 0 and negative counts.
    """
    cond = F.col("count").isNotNull()
    if min_count is not None:
        cond = cond & (F.col("count") >= F.lit(min_count))
    if max_count is not None:
        cond = cond & (F.col("count") <= F.lit(max_count))
    return plays.where(cond)


def collapse_repeated_pairs(plays: DataFrame) -> DataFrame:
    """One row per (user, track) of the valid rows: exact copies count once, the rest add up.

    Rows are hash-partitioned once on (user_id, track_id); both the de-duplication of whole
    rows and the per-pair sum then run in that partitioning without a second shuffle.
    """
    valid = valid_rows(plays).repartition("user_id", "track_id")
    distinct_rows = valid.dropDuplicates(["user_id", "track_id", "count", "__index_level_0__"])
    return distinct_rows.groupBy("user_id", "track_id").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_source_rows")
    )
