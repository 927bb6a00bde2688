"""Hand-computed cases on small tables built here, including NULLs, NaN, ties and repeated rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import also_played, cleaning, lookup, profiling, scoring
from encore.operators.bootstrap import resampled_means
from encore.operators.topk import top_k_inner_product
from encore.plans import factor_jobs
from encore.session import scratch_path
from encore.sources.factors import classify_vector_lines, factors_as_text, read_vector_csv, write_csv
from encore.sources.plays import PLAY_SCHEMA, label_splits

TRAIN = [("u1", "t1", 3), ("u1", "t2", 1), ("u2", "t1", 5), ("u2", "t3", 1), ("u3", "t1", 2), ("u3", "t2", 4),
         ("u3", "t4", 1), ("u4", "t3", 7)]
VALIDATION = [("u1", "t3", 2), ("u1", "t9", 1), ("u5", "t1", 1)]


def plays(spark, rows):
    return spark.createDataFrame([(u, c, t, i) for i, (u, t, c) in enumerate(rows)], PLAY_SCHEMA)


def test_profile_and_filters(spark):
    train = plays(spark, TRAIN)
    stats = profiling.split_statistics(train.withColumn("split", F.lit("train"))).first()
    assert (stats.n_rows, stats.n_users, stats.min_count, stats.max_count) == (8, 4, 1, 7)
    assert cleaning.filter_play_count(train).count() == 3
    assert cleaning.filter_play_count(train, min_count=2, max_count=None).count() == 5


def test_set_operations(spark):
    train, val = plays(spark, TRAIN), plays(spark, VALIDATION)
    assert sorted(r.user_id for r in lookup.users_except(train, val).collect()) == ["u2", "u3", "u4"]
    assert sorted(r.track_id for r in lookup.unheard_tracks(train, "u1").collect()) == ["t3", "t4"]


def test_collapse_repeated_pairs_counts_exact_copies_once(spark):
    rows = [("u", 2, "t", 0), ("u", 2, "t", 0), ("u", 3, "t", 7), ("u", 0, "t", 8), (None, 1, "t", 9)]
    df = spark.createDataFrame(rows, PLAY_SCHEMA)
    out = cleaning.collapse_repeated_pairs(df).collect()
    assert [(r["count"], r.n_source_rows) for r in out] == [(5, 2)]
    rep = profiling.duplicate_pair_report(df.withColumn("split", F.lit("train"))).first()
    assert (rep.n_rows, rep.n_exact_repeats, rep.n_distinct_counts, rep.total_count) == (4, 1, 3, 7)


def test_exact_search_ranks_by_inner_product_not_cosine(spark):
    items = spark.createDataFrame(
        [("0", [1.0, 0.0]), ("1", [0.0, 1.0]), ("2", [3.0, 3.0]), ("3", [1.0, 0.0])], "track_id string, features array<float>"
    )
    q = spark.createDataFrame([("q", [1.0, 0.0])], "user_id string, features array<float>")
    top3 = top_k_inner_product(q, items, 3).orderBy("rank").collect()
    assert [r.track_id for r in top3] == ["2", "0", "3"]
    assert [r.score for r in top3] == [3.0, 1.0, 1.0]
    assert top_k_inner_product(q, items, 10).count() == 4
    # excluded pairs are removed before the cut
    seen = spark.createDataFrame([("q", "2")], "user_id string, track_id string")
    top2 = top_k_inner_product(q, items, 2, exclude=seen).orderBy("rank").collect()
    assert [r.track_id for r in top2] == ["0", "3"]


def test_blocked_search_equals_single_block(spark):
    import random

    rnd = random.Random(7)
    items = spark.createDataFrame(
        [(f"t{i:03d}", [rnd.choice([0.0, 0.5, 1.0]) for _ in range(4)]) for i in range(300)],
        "track_id string, features array<float>",
    )
    users = spark.createDataFrame(
        [(f"u{i}", [rnd.random() for _ in range(4)]) for i in range(40)], "user_id string, features array<float>"
    )
    one = top_k_inner_product(users, items, 25).collect()
    many = top_k_inner_product(users, items, 25, items_per_block=37, queries_per_block=7).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
    assert len(one) == 40 * 25


def test_score_pairs_nan_for_missing_vectors(spark):
    pl = spark.createDataFrame([("u1", "t1", 1), ("u1", "tx", 2), (None, "t1", 3)], "user_id string, track_id string, count bigint")
    uf = spark.createDataFrame([("u1", [0.5, 2.0])], "user_id string, features array<float>")
    tf = spark.createDataFrame([("t1", [2.0, 0.25])], "track_id string, features array<float>")
    got = {(r.user_id, r.track_id): r.prediction for r in scoring.score_pairs(pl, uf, tf).collect()}
    assert got[("u1", "t1")] == 1.5
    assert math.isnan(got[("u1", "tx")]) and math.isnan(got[(None, "t1")])


def test_vector_text_round_trip_keeps_first_row(spark):
    vec = spark.createDataFrame(
        [("a", [0.1, 0.00001, 0.0]), ("b", [1.5, -2.0, 3.25])], "user_id string, features array<float>"
    )
    text = factors_as_text(vec, "user_id").collect()
    assert dict((r.user_id, r.features) for r in text)["a"] == "[0.1, 1.0E-5, 0.0]"
    path = scratch_path(spark, "test-vectors")
    write_csv(factors_as_text(vec, "user_id"), path)
    back = {r.user_id: r.features for r in read_vector_csv(spark, path).collect()}
    assert back == {r.user_id: r.features for r in vec.collect()}


def test_vector_line_validation(spark):
    # made-up export lines covering each rejection reason
    lines = [
        (0, "features"), (1, "[0.1, 2, 3.0E-2]"), (2, "  [ 1 ,2,  3 ]  "), (3, None), (4, ""), (5, "[1, 2]"),
        (6, "[1, NaN, 2]"), (7, "[1, 2, 3"), (8, "[1e50, 1, 1]"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, features string")
    got = {r.line_no: (r.reason, r.vector) for r in classify_vector_lines(df, 3).collect()}
    assert got[1][0] is None and got[1][1] == pytest.approx([0.1, 2.0, 0.03])
    assert got[2][0] is None
    assert got[0][0] == "header" and got[3][0] == "null" and got[4][0] == "empty"
    assert got[5][0] == "malformed" and got[6][0] == "malformed" and got[7][0] == "malformed"
    assert got[8][0] == "non_finite"


def test_reports_have_a_row_for_an_empty_split(spark):
    plays = spark.createDataFrame([("u", 2, "t", 0)], PLAY_SCHEMA)
    labeled = label_splits({"train": plays, "test": plays.limit(0)})
    found = profiling.with_empty_splits(profiling.split_statistics(labeled), ("train", "test"))
    assert sorted(map(tuple, found.collect())) == [("test", 0, 0, 0, None, None), ("train", 1, 1, 1, 2, 2)]


@pytest.mark.parametrize("long_lists, chunk", [(0, 3), (2, 3), (6, 256), (12, 1)])
def test_also_played_equals_comparing_all_audiences(spark, long_lists, chunk):
    rng = random.Random(long_lists)
    heard = {f"u{u}": {f"t{rng.randrange(30) if u > 4 else t}" for t in range(30 if u == 0 else 20 if u < 5 else rng.randrange(1, 9))} for u in range(25)}
    rows = [(u, t, 1) for u, tracks in heard.items() for t in tracks]
    audience = {t: {u for u in heard if t in heard[u]} for t in set().union(*heard.values())}
    want = []
    for a, of_a in audience.items():
        near = [(-len(of_a & of_b) / len(of_a | of_b), -len(of_a & of_b), b) for b, of_b in audience.items() if a != b and len(of_a & of_b) > 1]
        want += [(a, i + 1, b, -n, pytest.approx(-s)) for i, (s, n, b) in enumerate(sorted(near)[:4])]
    df = plays(spark, [*rows, *rows[:9], (None, "t1", 1), ("u1", None, 1)])
    found = also_played.also_played(df, 4, long_lists=long_lists, chunk=chunk).collect()
    assert sorted(map(tuple, found)) == sorted(want, key=lambda r: r[:2])


def test_also_played_moves_no_pairs_but_the_best(spark):
    df = plays(spark, [(f"u{u}", f"t{t}", 1) for u in range(9) for t in range(u, u + 5)])
    plan = also_played.also_played(df, 4)._jdf.queryExecution().executedPlan().toString()
    # pairs of tracks would come from exploded lists
    assert "Generate" not in plan and "CartesianProduct" in plan


def test_resampled_means_spread_like_samples_with_replacement(spark):
    rng = np.random.default_rng(4)
    values = rng.exponential(size=400)
    rows = spark.createDataFrame([(f"u{i}", float(v), float(-v)) for i, v in enumerate(values)], "user_id string, a double, b double")
    found = resampled_means(rows, "user_id", ["a", "b"]).toPandas()
    plain = rng.choice(values, (20_000, 400)).mean(axis=1)
    for q in (0.025, 0.975):
        limit = found["a"].quantile(q)
        assert abs((plain <= limit).mean() - q) < 0.02
    assert np.allclose(found["a"], -found["b"]) and len(found) == 2000
    assert resampled_means(rows.limit(0), "user_id", ["a"]).count() == 0


def test_model_and_popular_list_are_compared_on_the_same_users(spark, sf0001):
    rows = {r.metric: r for r in factor_jobs.compare_model_to_popularity(spark, sf0001).collect()}
    model = factor_jobs.ranking_metrics_factor_recs(spark, sf0001).first()
    assert rows["map"].model == pytest.approx(model.map) and rows["precision_at_k"].model == pytest.approx(model.precision_at_k)
    for r in rows.values():
        assert r.n_users == model.n_users and r.low <= r.model - r.baseline <= r.high


def test_plays_are_counted_before_users_are_looked_up(spark):
    rows = [("u1",)] * 3 + [("u2",)] * 2 + [("u3",), (None,)]
    users = spark.createDataFrame([("u1",), ("u1",), ("u3",), ("u4",), (None,)], "user_id string")
    counts = factor_jobs._rows_of_known_users(spark.createDataFrame(rows, "user_id string"), users)
    assert sorted(tuple(r) for r in counts.collect()) == [("u1", 3), ("u3", 1)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")  # the join reads what was counted
