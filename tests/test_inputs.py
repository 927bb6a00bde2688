"""Jobs on inputs that ordinary tables rarely have: damaged vectors, clean or all-bad tables, unusual ids."""

from __future__ import annotations

import numpy as np
import pytest
from encore.operators.topk import top_k_exact, top_k_inner_product
from encore.plans import profile_jobs, sampling_jobs, stream_jobs
from encore.sources.factors import read_vector_csv, write_csv
from encore.sources.plays import PLAY_SCHEMA

GOOD = [("u1", 2, "t1", 0), ("u2", 1, "t1", 1), ("u1", 3, "t2", 2)]
BAD = [(None, 2, "t1", 0), ("u2", 0, "t1", 1)]


def test_a_nan_item_leaves_the_other_lists_whole(spark):
    rng = np.random.default_rng(1)
    vectors = rng.random((50, 4)).astype(np.float32).tolist()
    vectors[7][2] = float("nan")
    items = spark.createDataFrame([(f"t{i:02}", v) for i, v in enumerate(vectors)], "track_id string, features array<float>")
    users = spark.createDataFrame([(f"u{i}", v) for i, v in enumerate(vectors[:3])], "user_id string, features array<float>")
    rows = top_k_inner_product(users, items, 5).collect()
    for u in range(3):
        scores = np.array(vectors, np.float64) @ np.array(vectors[u], np.float64)
        best = ["t07", *(f"t{i:02}" for i in np.argsort(-np.where(np.isnan(scores), -np.inf, scores))[:4])]
        assert [r.track_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == f"u{u}"] == best


def test_excluded_items_stay_out_with_infinite_vectors():
    items = np.array([[1.0, 0], [np.inf, 0], [2, 0], [3, 0]])
    rows, cols, _, _ = top_k_exact(np.array([[1.0, 1.0]]), items, 2, [np.array([1, 3])])
    assert cols.tolist() == [2, 0]


@pytest.mark.parametrize("rows", [GOOD, BAD, GOOD + BAD])
@pytest.mark.parametrize("one_file", [True, False])
def test_ingestion_of_clean_and_bad_tables_in_both_layouts(spark, tmp_path, rows, one_file):
    for split in ("train", "validation", "test"):
        table = spark.createDataFrame(rows, PLAY_SCHEMA)
        if one_file:
            table.toPandas().astype({"count": "int64"}).to_parquet(tmp_path / f"plays_{split}.parquet")
        else:
            table.repartition(2).write.parquet(str(tmp_path / f"plays_{split}.parquet"))
    found = profile_jobs.ingest_validate_splits(spark, str(tmp_path))
    assert found.count() == 3 * len(rows)
    good = [r for r in rows if r in GOOD]
    assert found.where("reason is null").count() == 3 * len(good)
    assert stream_jobs.stream_ingest_plays(spark, str(tmp_path)).count() == len(good)
    totals = {r.track_id: r.total_plays for r in stream_jobs.stream_track_play_totals(spark, str(tmp_path)).collect()}
    assert totals == ({"t1": 3, "t2": 3} if good else {})


def test_ids_survive_csv(spark, tmp_path):
    ids = [" a ", "", 'say "x"', "a,b", None, "\\N "]
    table = spark.createDataFrame([(i, "[1.0, 2.0]") for i in ids], "user_id string, features string")
    write_csv(table, str(tmp_path / "csv"))
    assert sorted((r.user_id for r in read_vector_csv(spark, str(tmp_path / "csv")).collect()), key=repr) == sorted(ids, key=repr)


def test_sample_goes_to_the_given_path(spark, sf0001, tmp_path):
    path = str(tmp_path / "sample")
    sample = sampling_jobs.sample_store_plays(spark, sf0001, path, fraction=1.0, user_share=1.0)
    assert sample.count() > 0 and sample.where("count > 1").count() == 0
    assert spark.read.parquet(path).count() == sample.count()


def test_one_user_can_be_chosen(spark, sf0001):
    user = profile_jobs.user_activity(spark, sf0001).orderBy("user_id").first().user_id
    heard = {r.track_id for r in profile_jobs.user_history(spark, sf0001, user).collect()}
    unheard = {r.track_id for r in profile_jobs.unheard_tracks_for_user(spark, sf0001, user).collect()}
    assert heard and unheard and not heard & unheard
