"""Play tables: (user_id, count, track_id, __index_level_0__) in train, validation and test."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PLAY_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("count", LongType(), True),
        StructField("track_id", StringType(), True),
        StructField("__index_level_0__", LongType(), True),
    ]
)
PLAY_COLUMNS = [f.name for f in PLAY_SCHEMA.fields]
SPLITS = ("train", "validation", "test")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, expected: StructType, what: str) -> None:
    """Raise ValueError if a column of ``expected`` is missing from ``found`` or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read a play table with its fixed schema, after checking the file schema (footers only)."""
    check_schema(spark.read.parquet(path).schema, PLAY_SCHEMA, path)
    return spark.read.schema(PLAY_SCHEMA).parquet(path)


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """One split ('train', 'validation' or 'test') from a folder holding plays_<split>.parquet."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}")
    return read_plays(spark, table_path(data_dir, f"plays_{split}"))


def read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All three splits, schema-checked before any row is read."""
    return {s: read_split(spark, data_dir, s) for s in SPLITS}


def label_splits(frames: dict[str, DataFrame], keep_index: bool = True) -> DataFrame:
    """Stack splits into one table with a leading ``split`` column."""
    cols = PLAY_COLUMNS if keep_index else [c for c in PLAY_COLUMNS if c != "__index_level_0__"]
    parts = [df.select(F.lit(name).alias("split"), *cols) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def has_keys(df: DataFrame) -> "F.Column":
    """Both ids present."""
    return F.col("user_id").isNotNull() & F.col("track_id").isNotNull()


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows a model can learn from: both ids and the count present (any count value)."""
    return df.where(has_keys(df) & F.col("count").isNotNull())


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that pass ingestion checks: both ids and a count of at least 1."""
    return df.where(has_keys(df) & F.col("count").isNotNull() & (F.col("count") >= 1))


def rejection_reason() -> "F.Column":
    """First failed check: 'null_key', 'null_count', 'bad_count', or NULL for a valid row."""
    return (
        F.when(F.col("user_id").isNull() | F.col("track_id").isNull(), F.lit("null_key"))
        .when(F.col("count").isNull(), F.lit("null_count"))
        .when(F.col("count") < 1, F.lit("bad_count"))
    )
