"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored

MAX_ROUNDS = 60


def components(edges: DataFrame) -> DataFrame:
    """(id, label): every node of (a long, b long) with the smallest id that it is connected to.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its larger
    neighbours, then to itself and its smaller ones. The number of rounds grows with the logarithm
    of the longest path. Work is joins and minima, so a node with very many neighbours is no bottleneck.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    now, before = stored(now, "edges"), None
    for _ in range(MAX_ROUNDS):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("of")).select("b", "m").unionByName(least.select(F.col("of").alias("b"), "m"))
        now = stored(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "edges")
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError("the components did not settle")
    return now.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
