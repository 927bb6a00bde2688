"""Forest index laws and recall of approximate search against exact search."""

from __future__ import annotations

from pyspark.sql import functions as F
from encore.operators import topk
from encore.operators.topk import top_k_inner_product
from encore.sources.factors import read_track_factors, read_user_factors
from encore.sources.plays import read_split


def test_lists_of_a_large_catalog_are_final_without_a_merge(spark):
    tracks = spark.range(70_000).select(
        F.format_string("t%05d", "id").alias("track_id"), F.array(F.pmod("id", F.lit(701)), F.pmod("id", F.lit(13))).cast("array<float>").alias("features")
    )
    users = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "user_id string, features array<float>")
    found = top_k_inner_product(users, tracks, 3)
    after_scoring = found._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]
    assert "Window" not in after_scoring and "Repartition" not in after_scoring
    got = {u: [r.track_id for r in sorted(found.where(F.col("user_id") == u).collect(), key=lambda r: r["rank"])] for u in "ab"}
    assert got == {"a": ["t00700", "t01401", "t02102"], "b": ["t00012", "t00025", "t00038"]}


def test_items_are_not_copied_for_each_block_of_queries(spark, sf0001):
    users, tracks = read_user_factors(spark, sf0001), read_track_factors(spark, sf0001)
    plan = top_k_inner_product(users, tracks, 5, queries_per_block=7)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join Cross" in plan


def test_marked_pairs_and_long_exclusions(spark, sf0001, monkeypatch):
    users, tracks = read_user_factors(spark, sf0001), read_track_factors(spark, sf0001)
    plays = read_split(spark, sf0001, "train").select("user_id", "track_id")
    short = top_k_inner_product(users, tracks, 50, exclude=plays, mark=plays).collect()
    assert short and not any(r.marked for r in short)
    monkeypatch.setattr(topk, "LONG_EXCLUSION", 3)
    assert sorted(short) == sorted(top_k_inner_product(users, tracks, 50, exclude=plays, mark=plays).collect())
    every = top_k_inner_product(users, tracks, 50, mark=plays)
    hits = every.join(plays.distinct(), ["user_id", "track_id"], "left_semi")
    assert hits.count() == every.where("marked").count() == hits.where("marked").count() > 0
