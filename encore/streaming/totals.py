"""Running per-track totals over a stream of play rows.

Two stateful queries read the same files. One keeps rows and plays per track; the other first
drops repeated (track, user) pairs (streaming de-duplication state) and counts listeners per track.
Both run in update mode and append each batch's changed totals to a log under
``<root>/<name>/batch_id=<id>`` (overwritten when a batch is replayed). The current totals are the
latest logged row per track. For very large state, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.plays import has_keys
from encore.streaming.ingest import read_play_stream


def _log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_track_totals(
    spark: SparkSession,
    source: str,
    root: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start both totals queries over files in folder ``source``; logs and checkpoints live under ``root``."""
    valid = read_play_stream(spark, source, file_glob, max_files_per_trigger)
    valid = valid.where(has_keys(valid) & F.col("count").isNotNull() & (F.col("count") >= 1))
    plays = valid.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("count").alias("total_plays")
    )
    listeners = (
        valid.select("track_id", "user_id")
        .dropDuplicates(["track_id", "user_id"])
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("n_listeners"))
    )
    queries = []
    for name, df in (("plays", plays), ("listeners", listeners)):
        w = (
            df.writeStream.outputMode("update")
            .foreachBatch(_log_writer(f"{root}/{name}"))
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def _latest(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    log = spark.read.parquet(path)
    latest = log.groupBy("track_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return latest.select("track_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """(track_id, n_rows, n_listeners, total_plays) as of the last completed batches."""
    plays = _latest(spark, f"{root}/plays", ["n_rows", "total_plays"])
    listeners = _latest(spark, f"{root}/listeners", ["n_listeners"])
    return plays.join(listeners, "track_id", "full").select(
        "track_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_listeners").cast("bigint").alias("n_listeners"),
        F.col("total_plays").cast("bigint").alias("total_plays"),
    )
