"""Stream play files into a validated table and a quarantine, exactly once across restarts.

Each micro-batch is split by :func:`encore.sources.plays.rejection_reason` and written to
``<table>/batch_id=<id>`` with overwrite. Spark records a batch in the checkpoint only after the
batch function returns, and replays an unfinished batch with the same id and the same files after a
restart; the replay overwrites that batch's folders, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from encore.sources.plays import PLAY_COLUMNS, PLAY_SCHEMA, rejection_reason


def read_file_stream(
    spark: SparkSession, source: str, schema: StructType, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of rows from the Parquet files in folder ``source`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_play_stream(
    spark: SparkSession, source: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of play rows from the files in folder ``source``."""
    return read_file_stream(spark, source, PLAY_SCHEMA, file_glob, max_files_per_trigger)


def _batch_writer(target: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        labeled = batch.withColumn("reason", rejection_reason()).persist()
        try:
            labeled.where(F.col("reason").isNull()).select(*PLAY_COLUMNS).write.mode("overwrite").parquet(
                f"{target}/batch_id={batch_id}"
            )
            labeled.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine}/batch_id={batch_id}"
            )
        finally:
            labeled.unpersist()

    return write


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once every present file is done."""
    stream = read_play_stream(spark, source, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(target, quarantine)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The rows written so far to a target or quarantine table (without the batch column)."""
    df = spark.read.parquet(table)
    return df.drop("batch_id")
