"""Tracks with overlapping audiences: for every track, those whose listeners overlap most with its own.

The shared listeners of all pairs of tracks are counted exactly, in two parts.

* Most users have few tracks. Their track lists are stored once. Tracks are dealt into blocks, and each block is one task that
  reads all lists as a stream, counts the pairs of its own tracks and keeps the best of them. So pairs are never moved or stored,
  and disk use follows the plays and not the pairs.
* The users with the longest lists would form most pairs, nearly all with a single shared listener. Theirs are never
  formed. Each track carries a bit for each of these few users; the common bits of two tracks are added to
  the count of the others. Pairs that only these users share are found by pattern: among tracks with the same bits, those
  with the smallest audience are the most similar to any track that shares no other listener with them.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.numbering import number_rows
from encore.session import checkpoint
from encore.sources.plays import has_keys

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG_LISTS = 6  # users whose pairs are never formed; at most 2**6 patterns of bits
PAIRS_PER_BLOCK = 1 << 23
CHUNK_TRACKS = 1 << 11
FOUND = "_a long, _b long, _n long, _either long"


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sum of their counts."""
    pairs, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first)


def _best_of_block(n_blocks: int, sizes: pd.DataFrame, bits: int, k: int, min_shared: int, at_once: int):
    """The ``k`` most similar tracks for each track of a block, from all track lists.

    Lists hold codes with ``bits`` low bits for the users with the longest lists. Codes fall with the audience's size: ``sizes`` has
    each size with the last code that has it.
    """
    last, size = sizes["_last"].to_numpy(), sizes["_size"].to_numpy()
    size_of = lambda code: size[np.searchsorted(last, code)]
    # a pair is one number: the track's place in its block, then the other track with its bits
    width = int(last[-1]).bit_length() + bits

    def pairs_in(lists: pa.Array, block: int):
        starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        flat = lists.flatten().to_numpy()
        mine = np.flatnonzero((flat >> bits) % n_blocks == block)
        owner = np.searchsorted(starts, mine, side="right") - 1
        length = np.diff(starts)[owner]
        cuts = np.flatnonzero(np.diff(np.cumsum(length) // at_once)) + 1
        for part in np.split(np.arange(len(mine)), cuts):
            n = length[part]
            others = flat[np.repeat(starts[owner[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            yield np.unique(np.repeat((flat[mine[part]] >> bits) // n_blocks << width, n) | others, return_counts=True)

    def run(batches):
        parts, waiting, block = [], 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch["_block"][0].as_py()
            for part in pairs_in(batch["_ts"], block):
                parts.append(part)
                waiting += len(part[0])
                if waiting > max(len(parts[0][0]), 2 * at_once):
                    parts, waiting = [_summed(parts)], 0
        if not sum(len(pairs) for pairs, _ in parts):
            return
        pairs, counts = _summed(parts)
        place, other = pairs >> width, pairs & ((1 << width) - 1)
        code, track = other >> bits, place * n_blocks + block
        itself = code == track  # once for each track, as its listeners' lists have it
        own = np.repeat(other[itself], np.diff(np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))))
        shared = counts + np.bitwise_count(other & own & ((1 << bits) - 1))
        fits = np.flatnonzero((shared >= min_shared) & ~itself)
        track, code, shared = track[fits], code[fits], shared[fits]
        either = size_of(track) + size_of(code) - shared
        order = np.lexsort((code, -shared, -shared / either, track))
        rank = np.arange(len(order)) - np.searchsorted(track[order], track[order])
        best = order[rank < k]
        yield pa.RecordBatch.from_arrays([pa.array(c[best].astype(np.int64)) for c in (track, code, shared, either)], names=["_a", "_b", "_n", "_either"])

    return run


def _pattern_finder(patterns: pd.DataFrame, k: int, min_shared: int):
    """The best tracks of all patterns that share ``min_shared`` bits or more with a track's own."""
    code, bits, size = (patterns[c].to_numpy() for c in ("_c", "_bits", "_size"))

    def run(batches):
        for pdf in batches:
            out = []
            for c, own, mine in zip(pdf["_c"], pdf["_bits"], pdf["_size"]):
                shared = np.bitwise_count(bits & own).astype(np.int64)
                fits = np.flatnonzero((shared >= min_shared) & (code != c))
                either = size[fits] + mine - shared[fits]
                best = np.lexsort((code[fits], -shared[fits], -shared[fits] / either))[:k]
                out.append(pd.DataFrame({"_a": c, "_b": code[fits[best]], "_n": shared[fits[best]], "_either": either[best]}))
            if out:
                yield pd.concat(out)

    return run


def also_played(plays: DataFrame, k: int = 10, min_shared: int = 2, long_lists: int = LONG_LISTS, chunk: int = CHUNK_TRACKS) -> DataFrame:
    """(track_id, rank, similar_track_id, shared_listeners, similarity): up to ``k`` other tracks for each track.

    Similarity is the number of users who played both tracks divided by that of users who played either one. Only
    tracks with ``min_shared`` (2 or more) common listeners count. Ties go to more shared listeners, then to the smaller
    id. Repeated rows change nothing; rows with a NULL id are ignored. A task forms about ``chunk`` times ``chunk`` pairs at once.
    """
    if min_shared < 2 or long_lists > 12:
        raise ValueError("min_shared must be at least 2, long_lists at most 12")
    spark = plays.sparkSession
    pairs = checkpoint(plays.where(has_keys(plays)).select("user_id", "track_id").distinct())
    sizes = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_size"))
    longest = [r.user_id for r in sizes.orderBy(F.desc("_size"), "user_id").limit(long_lists).collect()]
    bit = F.lit(0).cast("long")
    for i, user in enumerate(longest):
        bit = F.when(F.col("user_id") == user, F.lit(1 << i).cast("long")).otherwise(bit)
    audiences = pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("_size"), F.sum(bit).alias("_bits"))
    # among tracks of one size, codes sort like ids
    tracks = number_rows(audiences, [F.desc("_size"), F.col("track_id").asc()], name="_c")
    # n plays have at most sqrt(2 n) different sizes
    by_size = tracks.groupBy("_size").agg(F.max("_c").alias("_last")).toPandas().sort_values("_last")

    few = ~F.col("user_id").isin(longest)
    n_pairs = sizes.where(few).agg(F.sum(F.col("_size") * F.col("_size"))).first()[0] or 0
    found = spark.createDataFrame([], FOUND)
    if n_pairs:
        coded = pairs.where(few).join(tracks.select("track_id", F.shiftleft("_c", long_lists).bitwiseOR(F.col("_bits")).alias("_t")), "track_id")
        lists = checkpoint(coded.groupBy("user_id").agg(F.collect_list("_t").alias("_ts")).select("_ts"))
        n_blocks = max(spark.sparkContext.defaultParallelism, math.ceil(n_pairs / PAIRS_PER_BLOCK))
        blocks = spark.range(0, n_blocks, 1, n_blocks).withColumnRenamed("id", "_block")
        met = lists.coalesce(1).crossJoin(blocks.hint("shuffle_replicate_nl"))
        found = met.mapInArrow(_best_of_block(n_blocks, by_size, long_lists, k, min_shared, chunk * chunk), FOUND)

    # the k + 1 smallest audiences of each pattern: at most (k + 1) * 2**long_lists rows
    several = tracks.where(F.bit_count("_bits") >= 2).select("_c", "_bits", "_size")
    own = Window.partitionBy("_bits").orderBy("_size", "_c")
    patterns = several.withColumn("_r", F.row_number().over(own)).where(F.col("_r") <= k + 1).drop("_r").toPandas()
    if len(patterns):
        # a pair found both ways has its full count among the pairs that were formed
        found = found.union(several.mapInPandas(_pattern_finder(patterns, k, min_shared), FOUND)).repartition("_a")
        found = found.groupBy("_a", "_b").agg(F.max(F.struct("_n", "_either")).alias("_v")).select("_a", "_b", "_v.*")

    scored = found.withColumn("similarity", F.col("_n") / F.col("_either"))
    order = Window.partitionBy("_a").orderBy(F.desc("similarity"), F.desc("_n"), "_b")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    name = lambda c, column: tracks.select(F.col("_c").alias(c), F.col("track_id").alias(column))
    ranked = ranked.join(name("_a", "track_id"), "_a").join(name("_b", "similar_track_id"), "_b")
    return ranked.select("track_id", "rank", "similar_track_id", F.col("_n").alias("shared_listeners"), "similarity")
