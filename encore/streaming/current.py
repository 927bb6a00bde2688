"""The table of play counts that models train on, kept current from the live play log.

An event counts once, however far apart its copies arrive. Copies have the same time of play, so stored events are
looked up by day, and a micro-batch reads only the days that it touches. What is new becomes a small table of
changed pairs. Readers add these changes to the last compacted table; every ``COMPACT_EVERY`` batches all of them are merged into a
new one, so a read never meets more than that.

Each batch ends by adding one row to a log, which names the tables that make up the current state. Readers
follow the last row and so never see part of a batch. A batch that is repeated after a stop finds its row there, or
replaces what it had written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.events import EVENT_SCHEMA, event_rejection_reason
from encore.streaming.ingest import read_file_stream

COMPACT_EVERY = 8
PAIRS = "user_id string, track_id string, count bigint, last_played_at timestamp"
STATE = "batch_id bigint, tables array<string>"
SEEN = "event_id bigint, day int, batch_id bigint"


def _state(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """The last batch and the tables that hold its result."""
    last = spark.read.schema(STATE).parquet(f"{root}/state").orderBy(F.desc("batch_id")).first()
    return (-1, []) if last is None else (last.batch_id, list(last.tables))


def _record(spark: SparkSession, root: str, rows: list[tuple[int, list[str]]]) -> None:
    spark.createDataFrame(rows, STATE).coalesce(1).write.mode("append").parquet(f"{root}/state")


def _together(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Pairs of several tables, added up."""
    parts = [spark.read.schema(PAIRS).parquet(f"{root}/{t}") for t in tables] or [spark.createDataFrame([], PAIRS)]
    if len(parts) == 1:
        return parts[0]
    return reduce(DataFrame.unionByName, parts).groupBy("user_id", "track_id").agg(
        F.sum("count").alias("count"), F.max("last_played_at").alias("last_played_at")
    )


def _batch_writer(root: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done, tables = _state(spark, root)
        if batch_id <= done:
            return
        labeled = batch.withColumn("reason", event_rejection_reason()).persist()
        try:
            labeled.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/rejected/batch_id={batch_id}")
            day = F.floor(F.unix_micros("played_at") / F.lit(86_400_000_000)).cast("int")
            events = labeled.where(F.col("reason").isNull()).dropDuplicates(["event_id"]).withColumn("day", day)
            days = [r.day for r in events.select("day").distinct().collect()]
            seen = spark.read.schema(SEEN).parquet(f"{root}/events").where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            new = events.join(seen.select("event_id"), "event_id", "left_anti").persist()
            try:
                changed = new.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("count"), F.max("played_at").alias("last_played_at"))
                changed.write.mode("overwrite").parquet(f"{root}/changes-{batch_id}")
                # last, as a write to a folder makes Spark read again what was cached from it
                kept = new.select("event_id", "day", F.lit(batch_id).cast("long").alias("batch_id"))
                stored = kept.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                stored.partitionBy("day", "batch_id").parquet(f"{root}/events")
            finally:
                new.unpersist()
            tables = [*tables, f"changes-{batch_id}"]
            if len(tables) > compact_every:
                _together(spark, root, tables).write.mode("overwrite").parquet(f"{root}/compacted-{batch_id}")
                tables = [f"compacted-{batch_id}"]
            _record(spark, root, [(batch_id, tables)])
        finally:
            labeled.unpersist()

    return write


def start_current_plays(
    spark: SparkSession, source: str, root: str, file_glob: str = "*.parquet", available_now: bool = True,
    max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start keeping the table from event files in folder ``source``; its tables and checkpoint live under ``root``."""
    _record(spark, root, [])  # readers and the first batch find an empty log and no events
    spark.createDataFrame([], SEEN).write.mode("append").partitionBy("day", "batch_id").parquet(f"{root}/events")
    stream = read_file_stream(spark, source, EVENT_SCHEMA, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(root, compact_every)).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_plays(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, track_id, count, last_played_at) after the last completed batch."""
    return _together(spark, root, _state(spark, root)[1])
