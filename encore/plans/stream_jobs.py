"""Streaming jobs run to completion over the play files present in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import scratch_path
from encore.sources.plays import table_path
from encore.streaming import current, hourly, ingest, totals


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream a table stored as one file or as a folder of part files."""
    path = table_path(data_dir, name)
    files = spark.read.schema("_ string").parquet(path).inputFiles()
    alone = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return (data_dir, f"{name}.parquet") if alone else (path, "*.parquet")


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream plays_train into a validated table and a quarantine; returns the validated table."""
    root = scratch_path(spark, "stream-ingest")
    source, pattern = stream_source(spark, data_dir, "plays_train")
    q = ingest.start_ingest(
        spark,
        source,
        f"{root}/plays",
        f"{root}/quarantine",
        f"{root}/_checkpoint",
        file_glob=pattern,
    )
    q.awaitTermination()
    return ingest.read_ingested(spark, f"{root}/plays")


def stream_track_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-track totals over plays_train read as a stream; returns the final totals."""
    root = scratch_path(spark, "stream-totals")
    source, pattern = stream_source(spark, data_dir, "plays_train")
    for q in totals.start_track_totals(spark, source, root, file_glob=pattern):
        q.awaitTermination()
    return totals.current_totals(spark, root)


def stream_hourly_track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners of every track in every hour, from play_events read as a stream."""
    root = scratch_path(spark, "stream-hourly")
    source, pattern = stream_source(spark, data_dir, "play_events")
    hourly.start_hourly_chart(spark, source, root, file_glob=pattern).awaitTermination()
    return hourly.hourly_chart(spark, root)


def stream_current_play_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play counts of every (user, track) pair, from play_events read as a stream."""
    root = scratch_path(spark, "stream-current")
    source, pattern = stream_source(spark, data_dir, "play_events")
    current.start_current_plays(spark, source, root, file_glob=pattern).awaitTermination()
    return current.current_plays(spark, root)


# Reference SQL (DuckDB): what the streams hold once every file has been consumed.

VALID_TRAIN_ROWS_SQL = """
select user_id, count, track_id, __index_level_0__ from plays_train
where user_id is not null and track_id is not null and count is not null and count >= 1
"""

TRACK_TOTALS_SQL = """
select track_id, count(*) as n_rows, count(distinct user_id) as n_listeners, sum(count)::bigint as total_plays
from plays_train
where user_id is not null and track_id is not null and count is not null and count >= 1
group by track_id
"""

HOURLY_PLAYS_SQL = """
select to_timestamp(floor(epoch(played_at) / 3600) * 3600) at time zone 'UTC' as window_start, track_id,
    count(distinct event_id) as n_plays, count(distinct user_id) as n_listeners
from play_events
where user_id is not null and track_id is not null and played_at <= received_at and received_at <= played_at + interval 2 hours
group by 1, 2
"""

CURRENT_PLAYS_SQL = """
select user_id, track_id, count(distinct event_id) as count, max(played_at) at time zone 'UTC' as last_played_at
from play_events where user_id is not null and track_id is not null and played_at <= received_at group by user_id, track_id
"""
