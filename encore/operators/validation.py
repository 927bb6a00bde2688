"""Checks run before data is trusted: ingestion reasons and factor-table health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.vectors import is_finite_vector, norm
from encore.sources.plays import PLAY_COLUMNS, rejection_reason


def label_reasons(labeled: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid row, else the first failed check."""
    return labeled.select("split", *PLAY_COLUMNS, rejection_reason().alias("reason"))


def factor_table_health(factors: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: counts, the most common vector length (``rank``), bad lengths, non-finite vectors, norms."""
    length = F.size("features")
    lengths = (
        factors.where(F.col("features").isNotNull())
        .groupBy(length.alias("_len"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("_len").asc())
        .limit(1)
        .collect()
    )
    rank = int(lengths[0]["_len"]) if lengths else None
    good_length = F.col("features").isNotNull() & (length == F.lit(rank if rank is not None else -1))
    finite = F.coalesce(is_finite_vector("features"), F.lit(True))
    usable = good_length & finite
    return factors.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_ids"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("n_null_ids"),
        F.count(F.when(~good_length, 1)).alias("n_bad_length"),
        F.count(F.when(~finite, 1)).alias("n_non_finite"),
        F.min(F.when(usable, norm("features"))).alias("min_norm"),
        F.max(F.when(usable, norm("features"))).alias("max_norm"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows", "n_ids", "n_null_ids",
        F.lit(rank).cast("int").alias("rank"),
        "n_bad_length", "n_non_finite", "min_norm", "max_norm",
    )
