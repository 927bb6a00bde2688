"""An hourly chart of tracks from the live play log, exact although plays arrive late, twice or out of order.

A play counts if it arrived within two hours. That is decided from the play's own two times, not from what the
stream has read before: Spark's watermark would drop different rows depending on their order. Plays are stored by
day; each micro-batch then rebuilds the chart of the days that it touched from their stored plays, in which copies of
an event meet. An hour's rows no longer change once plays received two hours after its end have been read.

Every write replaces what the same batch wrote before, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.events import EVENT_SCHEMA, event_rejection_reason
from encore.streaming.ingest import read_file_stream

GRACE_HOURS = 2


def _hour() -> F.Column:
    """The start of the UTC clock hour of the play, in any session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros("played_at") / F.lit(3_600_000_000)) * 3600)


def hourly_counts(plays: DataFrame) -> DataFrame:
    """(day, window_start, track_id, n_plays, n_listeners) of plays, each event counted once."""
    return plays.dropDuplicates(["event_id"]).groupBy("day", _hour().alias("window_start"), "track_id").agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("user_id").alias("n_listeners")
    )


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.unix_micros("received_at") - F.unix_micros("played_at") > GRACE_HOURS * 3_600_000_000
        labeled = batch.withColumn("reason", event_rejection_reason()).withColumn("late", late).persist()
        try:
            for name, rows in (("rejected", F.col("reason").isNotNull()), ("late", F.col("reason").isNull() & F.col("late"))):
                labeled.where(rows).drop("late").write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
            day = F.floor(F.unix_micros("played_at") / F.lit(86_400_000_000)).cast("int")
            plays = labeled.where(F.col("reason").isNull() & ~F.col("late")).select("event_id", "user_id", "track_id", "played_at", day.alias("day"))
            days = [r.day for r in plays.select("day").distinct().collect()]
            if days:
                plays = plays.withColumn("batch_id", F.lit(batch_id))
                _replace(plays, f"{root}/plays", "day", "batch_id")
                stored = batch.sparkSession.read.option("basePath", f"{root}/plays").parquet(*[f"{root}/plays/day={d}" for d in days])
                _replace(hourly_counts(stored), f"{root}/chart", "day")
        finally:
            labeled.unpersist()

    return write


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` in place of the partitions that it has rows for."""
    writer = df.hint("rebalance", partitions[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


def start_hourly_chart(
    spark: SparkSession, source: str, root: str, file_glob: str = "*.parquet", available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the chart over event files in folder ``source``; its tables and checkpoint live under ``root``."""
    stream = read_file_stream(spark, source, EVENT_SCHEMA, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(root)).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_chart(spark: SparkSession, root: str) -> DataFrame:
    """(window_start, track_id, n_plays, n_listeners) of all hours read so far."""
    schema = "window_start timestamp, track_id string, n_plays bigint, n_listeners bigint, day int"
    return spark.read.schema(schema).parquet(f"{root}/chart").drop("day")
