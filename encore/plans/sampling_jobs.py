"""Sampling and splitting jobs over the train plays."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from encore.operators import sampling
from encore.session import scratch_path
from encore.sources.plays import read_split

LOG = logging.getLogger(__name__)


def sample_users_keep_validation(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    train = read_split(spark, data_dir, "train")
    return sampling.sample_users_keep(train, read_split(spark, data_dir, "validation"), fraction, seed)


def bernoulli_sample_plays(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sampling.bernoulli_sample(read_split(spark, data_dir, "train"), fraction, seed)


def random_split_plays(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every train row with a random split; the row count of each split is logged."""
    rows = sampling.random_split(read_split(spark, data_dir, "train"), (0.6, 0.2, 0.2), seed=seed)
    for size in sampling.split_sizes(rows).orderBy("split").collect():
        LOG.info("split %s: %d rows", size["split"], size["n_rows"])
    return rows


def store_sample(sample: DataFrame, path: str) -> DataFrame:
    """Write a sample as Parquet at a caller-given path, replacing earlier output; return it read back."""
    sample.write.mode("overwrite").parquet(path)
    return sample.sparkSession.read.parquet(path)


def sample_store_plays(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    fraction: float = 0.01,
    user_share: float = 0.5,
    max_count: int | None = 1,
    seed: int = 42,
) -> DataFrame:
    """Rows with count <= ``max_count``, those of a share of the users kept at rate ``fraction``, stored as Parquet.

    ``path`` is replaced if it exists; without one the sample goes to a new folder under the shared folder.
    """
    train = read_split(spark, data_dir, "train")
    sample = sampling.sample_rows_of_some_users(train, fraction, user_share, max_count, seed)
    return store_sample(sample, path or scratch_path(spark, "play-sample"))
