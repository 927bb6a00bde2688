"""Streaming ingestion survives a stop and restart without losing or repeating rows."""

from __future__ import annotations

import tempfile
import time
from collections import Counter

from encore.sources.plays import read_split, valid_rows
from encore.plans.stream_jobs import CURRENT_PLAYS_SQL, HOURLY_PLAYS_SQL
from encore.streaming import  ingest, totals


def test_ingest_resumes_exactly_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train = read_split(spark, sf001, "train")
    train.repartition(4).write.parquet(f"{root}/source")
    args = (spark, f"{root}/source", f"{root}/plays", f"{root}/quarantine", f"{root}/ckpt")
    first = ingest.start_ingest(*args, available_now=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    again = ingest.start_ingest(*args, available_now=True, max_files_per_trigger=1)
    again.awaitTermination()
    once_more = ingest.start_ingest(*args, available_now=True)
    once_more.awaitTermination()
    got = Counter(tuple(r) for r in ingest.read_ingested(spark, f"{root}/plays").collect())
    want = Counter(tuple(r) for r in valid_rows(train).collect())
    assert got == want
    bad = ingest.read_ingested(spark, f"{root}/quarantine").count()
    assert bad + sum(want.values()) == train.count()


def test_track_totals_stream(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train = read_split(spark, sf001, "train")
    train.repartition(3).write.parquet(f"{root}/source")
    for q in totals.start_track_totals(spark, f"{root}/source", f"{root}/out", max_files_per_trigger=1):
        q.awaitTermination()
    got = {r.track_id: (r.n_rows, r.n_listeners, r.total_plays) for r in totals.current_totals(spark, f"{root}/out").collect()}
    rows = valid_rows(train).collect()
    assert len(got) == len({r.track_id for r in rows})
    some = rows[0].track_id
    mine = [r for r in rows if r.track_id == some]
    assert got[some] == (len(mine), len({r.user_id for r in mine}), sum(r["count"] for r in mine))
