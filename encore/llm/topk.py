"""Exact top-k inner-product search by distributed histogram selection.

Every query meets every candidate, in blocks. The first passes only count: for each query, a
histogram of its scores over ranges that cover all possible scores, added up over all blocks of
candidates. Read from the top, it tells which range holds the k-th best score; the next pass counts
inside that range, until the k-th score itself is known. A last pass then returns the candidates
above it and, of those equal to it, the ones with the smallest ids. Scores are never stored.

A block's histogram starts at the top and ends where it has counted k candidates, as the k-th best
score of all cannot lie lower. So a block sends at most k counts for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint

CANDIDATES_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 12
RANGE_BITS = 11  # each pass splits a range of scores into 2048
TILE = 1 << 22  # scores held at once by a task


def quantized(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): floor(scale * x) of every component; rows with a NULL or non-finite part are left out.

    Components are held within the range whose inner products surely fit 64 bits: for 64 dimensions, +-2**27.
    """
    x = F.col(vector_col)
    sound = F.col(id_col).isNotNull() & x.isNotNull() & ~F.exists(x, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    most = F.floor(F.sqrt(F.lit(float(1 << 60)) / F.greatest(F.size(x), F.lit(1)))).cast("double")
    whole = F.transform(x, lambda e: F.greatest(F.least(F.floor(e.cast("double") * scale).cast("double"), most), -most).cast("int"))
    return vectors.where(sound).select(F.col(id_col).alias("id"), whole.alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of components as exact doubles, filled with zeros up to ``width``."""
    parts = column.combine_chunks()
    lengths = np.diff(parts.offsets.to_numpy())
    flat = parts.flatten().to_numpy().astype(np.float64)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths] or [[]]).astype(int)] = flat
    return out


def _tiles(queries: pa.Table, items: pa.Table, width: int):
    """(range of queries, ids of candidates, scores), with the query's own id marked by the lowest score.

    Doubles hold the products of all but very large components exactly; those few rows are multiplied as integers.
    """
    if not len(queries) or not len(items):
        return
    q, x = _matrix(queries["v"], width), _matrix(items["v"], width).T
    query_ids, item_ids = queries["id"].to_numpy(), items["id"].to_numpy()
    step = max(1, TILE // len(item_ids))
    large = math.sqrt(2**53 / width)
    big_q, big_x = np.flatnonzero(np.abs(q).max(axis=1) > large), np.flatnonzero(np.abs(x).max(axis=0) > large)
    for a in range(0, len(q), step):
        scores = q[a : a + step] @ x
        lowest = -np.inf
        if len(big_q) or len(big_x):
            scores, lowest = scores.astype(np.int64), np.iinfo(np.int64).min
            mine = big_q[(big_q >= a) & (big_q < a + step)]
            scores[mine - a] = q[mine].astype(np.int64) @ x.astype(np.int64)
            scores[:, big_x] = q[a : a + step].astype(np.int64) @ x[:, big_x].astype(np.int64)
        scores[query_ids[a : a + step, None] == item_ids] = lowest
        yield slice(a, a + step), item_ids, scores


def _count(k: int, width: int, shift: int):
    """Histogram counts of scores from the top of each query's range, (id, range, n)."""

    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        out = [[], [], []]
        for at, _, scores in _tiles(queries, items, width):
            low, high = (queries[c].to_numpy()[at, None] for c in ("low", "high"))
            ids = queries["id"].to_numpy()[at]
            # the k best of the block hold all that can matter; everything above the range has been counted before
            if k < scores.shape[1]:
                scores = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]
            row, col = np.nonzero((scores >= low) & (scores <= high))
            part = (scores[row, col].astype(np.int64) - low[row, 0]) >> shift
            pair, n = np.unique(row.astype(np.int64) << 32 | part, return_counts=True)
            for c, v in zip(out, (ids[pair >> 32], pair & 0xFFFFFFFF, n)):
                c.append(v)
        joined = [np.concatenate(c).astype(np.int64) if c else np.empty(0, np.int64) for c in out]
        return pa.table(dict(zip(("id", "part", "n"), map(pa.array, joined))))

    return run


def _select(k: int, width: int):
    """Candidates above the k-th score and the first of those equal to it, (query_id, vec_id, score)."""

    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        order = np.argsort(items["id"].to_numpy(), kind="stable")
        items = items.take(pa.array(order))
        out = [[], [], []]
        for at, item_ids, scores in _tiles(queries, items, width):
            low = queries["low"].to_numpy()[at, None]
            ids = queries["id"].to_numpy()[at]
            row, col = np.nonzero(scores >= low)
            found = scores[row, col]
            best = np.lexsort((col, -found, row))  # ids ascend with the column
            row, col, found = row[best], col[best], found[best]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            for c, v in zip(out, (ids[row[keep]], item_ids[col[keep]], found[keep])):
                c.append(v)
        joined = [np.concatenate(c).astype(np.int64) if c else np.empty(0, np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, joined))))

    return run


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates of each query, ties to smaller ids.

    Both tables have (id long, v array<int>), as :func:`quantized` makes them. A candidate with the
    query's own id takes no part. Queries with the same id are answered once, from the smallest vector;
    candidates that repeat an id are separate rows. Shorter vectors count as filled with zeros. With
    fewer than k candidates all are returned; without any, the query has no row.
    """
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    size = lambda df: df.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, e: s + e.cast("double") * e))).first()
    (n_queries, wide, long_), (n, wider, longer) = size(queries), size(candidates)
    width = max(wide or 1, wider or 1, 1)
    bound = math.isqrt(int((long_ or 0) * (longer or 0) * (1 + 1e-9))) + 2  # no inner product is larger
    # blocks of candidates: enough for the tasks that the session asks for, each of bounded size
    wanted = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, math.ceil(n / CANDIDATES_PER_BLOCK), min(wanted, math.ceil(n / 1024)))
    query_blocks = max(1, math.ceil(n_queries / QUERIES_PER_BLOCK))
    lanes = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    spread = candidates.withColumn("_b", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")).withColumn("_q", lanes(query_blocks))

    def against_all(asked: DataFrame, work, schema: str) -> DataFrame:
        asked = asked.withColumn("_q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("_b", lanes(blocks))
        return asked.groupBy("_q", "_b").cogroup(spread.groupBy("_q", "_b")).applyInArrow(work, schema)

    # low and high: the range that holds the k-th best score; above: candidates better than high
    state = queries.select("id", "v", F.lit(-bound).cast("long").alias("low"), F.lit(bound).cast("long").alias("high"), F.lit(0).cast("long").alias("above"))
    bits = (2 * bound + 1).bit_length()
    while bits > 0:
        shift = max(0, bits - RANGE_BITS)
        counts = against_all(state, _count(k, width, shift), "id long, part long, n long").groupBy("id", "part").agg(F.sum("n").alias("n"))
        down = counts.withColumn("_sum", F.sum("n").over(Window.partitionBy("id").orderBy(F.col("part").desc())))
        known = state.select("id", "above").withColumnRenamed("id", "_id")
        reached = down.join(known, F.col("id") == F.col("_id")).where(F.col("above") + F.col("_sum") >= k)
        found = reached.groupBy(F.col("id").alias("_found")).agg(F.max_by(F.struct("part", (F.col("_sum") - F.col("n")).alias("over")), "part").alias("at"))
        low = F.col("low") + F.shiftleft(F.col("at.part"), shift)
        state = state.join(found, F.col("id") == F.col("_found"), "left").select(
            "id", "v",
            F.coalesce(low, "low").alias("low"),  # fewer than k candidates: everything from the lowest score on, and no more counting
            F.when(low.isNotNull(), low + ((1 << shift) - 1)).otherwise(F.col("low") - 1).alias("high"),
            (F.col("above") + F.coalesce("at.over", F.lit(0))).alias("above"),
        )
        state = checkpoint(state)
        bits = shift
    chosen = against_all(state, _select(k, width), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return chosen.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
