"""Factor tables (key, features array<float>), their text export, and decoding of vector text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from encore.functions.vectors import is_finite_vector, parse_vector_text, vector_text, vector_text_pattern
from encore.sources.plays import check_schema, table_path

LINE_SCHEMA = StructType([StructField("line_no", LongType(), True), StructField("features", StringType(), True)])


# ids keep their outer spaces and quotes, and an empty id stays apart from a missing one
CSV_OPTIONS = {
    "header": True, "nullValue": "\\N", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def factor_schema(key: str) -> StructType:
    return StructType(
        [StructField(key, StringType(), True), StructField("features", ArrayType(FloatType(), True), True)]
    )


def read_factors(spark: SparkSession, path: str, key: str) -> DataFrame:
    """A factor table with columns (key, features), schema-checked."""
    schema = factor_schema(key)
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_factors(spark, table_path(data_dir, "user_factors"), "user_id")


def read_track_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_factors(spark, table_path(data_dir, "track_factors"), "track_id")


def read_factor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "factor_lines")
    check_schema(spark.read.parquet(path).schema, LINE_SCHEMA, path)
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def factors_as_text(factors: DataFrame, key: str, include_id: bool = True) -> DataFrame:
    """(key, features) with features as '[e0, e1, ...]' text that decodes back bit for bit."""
    text = vector_text("features").alias("features")
    return factors.select(key, text) if include_id else factors.select(text)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write with a header row, replacing earlier output.

    By default every task writes its own part file (each with a header), so no single task
    handles the whole table; ``single_file=True`` funnels everything through one writer.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_vector_csv(spark: SparkSession, path: str, key: str | None = "user_id") -> DataFrame:
    """Read a vector CSV written by :func:`write_csv` back into (key, features array<float>)."""
    fields = ([StructField(key, StringType(), True)] if key else []) + [
        StructField("features", StringType(), True)
    ]
    text = spark.read.schema(StructType(fields)).options(**CSV_OPTIONS).csv(path)
    decoded = parse_vector_text("features").alias("features")
    return text.select(key, decoded) if key else text.select(decoded)


def classify_vector_lines(lines: DataFrame, rank: int, text_col: str = "features") -> DataFrame:
    """Add ``vector`` (array<float>, NULL if invalid) and ``reason`` (NULL if valid).

    A valid line, after trimming outer white space, is '[' then exactly ``rank`` numbers separated
    by commas then ']', each number finite once rounded to float. Reasons: 'null', 'empty',
    'header', 'malformed' (bad shape, wrong length, NaN or other text), 'non_finite' (overflows).
    """
    trimmed = F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "")
    shape_ok = trimmed.rlike(vector_text_pattern(rank))
    parsed = F.when(shape_ok, parse_vector_text(trimmed))
    reason = (
        F.when(F.col(text_col).isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(F.lower(trimmed) == "features", F.lit("header"))
        .when(~shape_ok, F.lit("malformed"))
        .when(~is_finite_vector(parsed) | (F.size(parsed) != rank), F.lit("non_finite"))
    )
    return lines.withColumn("_parsed", parsed).withColumn("reason", reason).select(
        *lines.columns, F.when(F.col("reason").isNull(), F.col("_parsed")).alias("vector"), "reason"
    )
