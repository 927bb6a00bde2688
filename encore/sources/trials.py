"""The tuning-trial log: one line per fitted configuration of a grid sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.plays import table_path

TRIAL_COLUMNS = [
    "trial_id", "sweep_id", "model", "grid_position", "rank", "reg_param", "alpha", "max_iter",
    "user_fraction", "k", "map", "precision_at_k", "rmse", "n_users", "status", "started_at",
]


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "tuning_trials"))
    missing = [c for c in TRIAL_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"tuning_trials: missing columns {missing}")
    return df.select(*TRIAL_COLUMNS)


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Lines written twice are exact copies sharing a trial_id; keep one line per trial."""
    return trials.dropDuplicates(["trial_id"])
