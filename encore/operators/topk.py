"""Exact top-k maximum inner-product search over two factor tables.

All pairs must be scored, so the queries are dealt into blocks, and each block is one task that reads all items as a
stream. The task holds its queries with their k best items so far, and returns the final lists: no pair and no partial
list is ever shuffled. The items are packed and stored once, and every block of queries reads them from there, so disk
use follows the two tables and not their product. Items come by falling length. As soon as no item
of the remaining lengths can enter a query's list, that query is done. A catalog beyond ``items_per_block`` is divided
too, and the lists of its parts are merged; that bounds the memory of every task, whatever the size of the tables.

Scores are sums of float products taken in double, added left to right over the dimensions, so
they equal ``aggregate(zip_with(a, b, *), 0D, +)`` bit for bit. Ties are broken by item key.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.vectors import norm
from encore.session import checkpoint

# the task-side kernels below travel with the job, so executors need only NumPy and PyArrow
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ITEMS_PER_BLOCK = 1 << 24
DEFAULT_QUERIES_PER_BLOCK = 1 << 14
# items that are sorted and packed together
ITEMS_PER_PARTITION = 1 << 18
# a query that excludes more items than this is noted at the items, so that no task holds its list
LONG_EXCLUSION = 1 << 12
# few queries are still dealt to all cores, in blocks of at least this many
MIN_QUERIES_PER_BLOCK = 256
# queries that are scored and ranked together in a task
TILE_QUERIES = 256
# rounding of a float32 product, relative to the lengths of both vectors and for each dimension
ROUNDING = 4.0 * float(np.finfo(np.float32).eps)


def _candidates(approx: np.ndarray, k: int, slack: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells within ``slack`` (per row) of the row's floor or, where there is none, of its k-th largest; excludes -inf."""
    n_cols = approx.shape[1]
    with np.errstate(invalid="ignore"):
        least = np.where(np.isfinite(slack), floor - slack, -np.inf)
        free = np.flatnonzero(np.isneginf(floor) & np.isfinite(slack))
        if k < n_cols and len(free):
            key = np.where(np.isnan(approx[free]), np.inf, approx[free])
            kth = np.partition(key, n_cols - k, axis=1)[:, n_cols - k].astype(np.float64)
            least[free] = np.where(np.isfinite(kth), kth - 2.0 * slack[free], -np.inf)
        # rounded down, so that the comparison in single precision loses nothing
        least = np.nextafter(least.astype(np.float32), np.float32(-np.inf))
        take = ~(approx < least[:, None])
    if np.isneginf(least).any():
        take &= approx != -np.inf
    return np.divmod(np.flatnonzero(take), n_cols)


def _rank_candidates(rows, cols, scores, n_rows: int, k: int):
    """Order candidates by row, score descending (NaN first), column ascending; the positions and ranks of k per row."""
    order = np.lexsort((cols, -np.where(np.isnan(scores), np.inf, scores), rows))
    starts = np.searchsorted(rows[order], np.arange(n_rows))
    rank = np.arange(len(rows)) - starts[rows[order]] + 1
    keep = rank <= k
    return order[keep], rank[keep]


def top_k_exact(q: np.ndarray, items: np.ndarray, k: int, excluded=None, floor: np.ndarray | None = None):
    """Top k items per query row by exact left-to-right inner product, ties to the smaller column.

    A BLAS product in single precision ranks all cells first; it differs from the exact sum by less than
    ``ROUNDING d |q| |y|``, so every cell that could belong to the exact top k lies within twice that bound of the row's k-th
    product. Only those candidates are re-scored exactly. ``excluded`` is an optional list of column arrays, one per
    row. Scores below a row's ``floor`` may be left out. Returns (row, col, rank, score).
    """
    d = q.shape[1]
    floor = np.full(len(q), -np.inf) if floor is None else floor
    odd = np.flatnonzero(~np.isfinite(items).all(axis=1))
    with np.errstate(invalid="ignore", over="ignore", under="ignore"):
        approx = q.astype(np.float32) @ items.astype(np.float32).T
        lengths = np.sqrt((items * items).sum(axis=1))
        lengths[odd] = 0.0
        reach = np.sqrt((q * q).sum(axis=1)) * lengths.max(initial=0.0)
        slack = np.where(reach < 1e37, ROUNDING * (d + 2) * reach + 1e-37, np.inf)
    # an item with a NaN or infinite element has no usable bound: it takes no part in the cut and is always scored exactly
    approx[:, odd] = -np.inf
    always = np.ones((q.shape[0], len(odd)), dtype=bool)
    if excluded is not None:
        for r, cols in enumerate(excluded):
            if cols is not None and len(cols):
                approx[r, cols] = -np.inf
                always[r] &= ~np.isin(odd, cols)
    rows, cols = _candidates(approx, k, slack, floor)
    if len(odd):
        r, c = np.nonzero(always)
        rows, cols = np.concatenate([rows, r]), np.concatenate([cols, odd[c]])
    with np.errstate(invalid="ignore", over="ignore"):
        exact = q[rows, 0] * items[cols, 0]
        for j in range(1, d):
            exact += q[rows, j] * items[cols, j]
    best, rank = _rank_candidates(rows, cols, exact, q.shape[0], k)
    return rows[best], cols[best], rank, exact[best]


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of doubles; a NULL element is NaN."""
    size = pc.list_value_length(vectors)
    if pc.min_max(size)["min"] != pc.min_max(size)["max"]:
        raise ValueError("all vectors must have the same length")
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float32).astype(np.float64).reshape(len(vectors), -1)


class _Pairs:
    """(query, item) pairs given as a list of item keys for each query, found by item."""

    def __init__(self, lists: pa.Array):
        ids = pc.list_flatten(lists).dictionary_encode()
        order = np.argsort(ids.indices.to_numpy(), kind="stable")
        self.ids = ids.dictionary
        self.queries = pc.list_parent_indices(lists).to_numpy()[order]
        self.starts = np.searchsorted(ids.indices.to_numpy()[order], np.arange(len(self.ids) + 1))

    def among(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(query, position in ``keys``) of the pairs whose item is given."""
        at = pc.index_in(keys, self.ids)
        cols = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
        return expand(self.starts, self.queries, at.drop_null().to_numpy(), cols)


def expand(starts: np.ndarray, members: np.ndarray, groups: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(member, column) for all members of each column's group; group g has ``members[starts[g]:starts[g + 1]]``."""
    size = starts[groups + 1] - starts[groups]
    place = np.repeat(starts[groups] - np.cumsum(size) + size, size) + np.arange(size.sum())
    return members[place], np.repeat(cols, size)


class Lists:
    """A block of queries with the k best of all items seen so far.

    ``queries`` has ``_q`` (key) and ``_v`` (vector), and may have ``_seen`` and ``_marked`` (lists of item keys). Its columns named in ``keep`` are
    returned with each row of a list.
    """

    def __init__(self, queries: pa.Table, k: int, keep: Sequence[str] = ()):
        queries = queries.combine_chunks()
        column = lambda name: queries[name].chunk(0)
        self.k, self.keys, self.q = k, column("_q"), matrix(column("_v"))
        self.keep = [column(name) for name in keep]
        self.lengths = np.sqrt((self.q * self.q).sum(axis=1))
        self.seen, self.marked = (_Pairs(column(c)) if c in queries.column_names else None for c in ("_seen", "_marked"))
        self.floor = np.full(len(self.q), -np.inf)
        self.items = []  # (number of the first, keys) of runs of items
        self.tiles = [[] for _ in range(0, len(self.q), TILE_QUERIES)]  # found (row, item, score) of each tile
        self.waiting = np.zeros(len(self.tiles), np.int64)

    def _excluded(self, items: pa.Table, order: pa.Array, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(query, column) of the given items that queries exclude, by query."""
        rows, cols = self.seen.among(keys)
        if "_barred" in items.column_names:
            barred = items["_barred"].combine_chunks().take(order)
            at = pc.index_in(pc.list_flatten(barred), self.keys)
            here = at.is_valid().to_numpy(zero_copy_only=False)
            rows = np.concatenate([rows, at.drop_null().to_numpy()])
            cols = np.concatenate([cols, pc.list_parent_indices(barred).to_numpy()[here]])
        order = np.argsort(rows, kind="stable")
        return rows[order], cols[order]

    def _enlist(self, keys: pa.Array) -> int:
        """Remember the keys of further items; the number of the first."""
        first = self.items[-1][0] + len(self.items[-1][1]) if self.items else 0
        self.items.append((first, keys))
        while len(self.items) > 1 and len(self.items[-2][1]) <= len(self.items[-1][1]):
            (start, a), (_, b) = self.items[-2:]
            self.items[-2:] = [(start, pa.concat_arrays([a, b]))]
        return first

    def _found(self, tile: int, rows: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        self.tiles[tile].append((rows, items, scores))
        self.waiting[tile] += len(rows)
        if self.waiting[tile] > self.k * TILE_QUERIES // 2:
            self._merge(tile)

    def add_items(self, items: pa.Table) -> None:
        """Take ``items`` (``_i``, ``_v`` and perhaps ``_barred``, keys of queries that exclude the item) into account."""
        items = items.combine_chunks()
        vectors = matrix(items["_v"].chunk(0))
        with np.errstate(invalid="ignore", over="ignore"):
            longest = np.sqrt((vectors * vectors).sum(axis=1)).max() * (1 + 1e-9)
            hopeless = self.lengths * longest < self.floor
        if hopeless.all():
            return
        order = pc.sort_indices(items["_i"].chunk(0))  # equal scores go to the smaller key
        keys, vectors = items["_i"].chunk(0).take(order), vectors[order.to_numpy()]
        first = self._enlist(keys)
        heard = self._excluded(items, order, keys) if self.seen else None
        for tile in range(len(self.tiles)):
            rows = tile * TILE_QUERIES + np.flatnonzero(~hopeless[tile * TILE_QUERIES : (tile + 1) * TILE_QUERIES])
            if not len(rows):
                continue
            excluded = None
            if heard:
                a, b = np.searchsorted(heard[0], rows), np.searchsorted(heard[0], rows, side="right")
                excluded = [heard[1][i:j] for i, j in zip(a, b)]
            row, col, _, score = top_k_exact(self.q[rows], vectors, self.k, excluded, self.floor[rows])
            if len(row):
                self._found(tile, rows[row], first + col, score)
                if self.waiting[tile] and np.isneginf(self.floor[rows]).any():
                    self._merge(tile)

    def _keys_of(self, items: np.ndarray) -> pa.Array:
        """The keys of items given by rising number."""
        cuts = np.searchsorted(items, [start for start, _ in self.items] + [np.iinfo(np.int64).max])
        return pa.concat_arrays([keys.take(pa.array(items[a:b] - start)) for (start, keys), a, b in zip(self.items, cuts, cuts[1:])])

    def _merge(self, tile: int) -> None:
        """Keep the k best of a tile's queries, in order."""
        rows, items, scores = (np.concatenate(c) for c in zip(*self.tiles[tile]))
        first = tile * TILE_QUERIES
        found, place = np.unique(items, return_inverse=True)
        order = pc.sort_indices(self._keys_of(found)).to_numpy()
        by_key = np.empty(len(found), np.int64)
        by_key[order] = np.arange(len(found))
        best, rank = _rank_candidates(rows - first, by_key[place], scores, min(TILE_QUERIES, len(self.q) - first), self.k)
        rows, items, scores = rows[best], items[best], scores[best]
        self.tiles[tile], self.waiting[tile] = [(rows, items, scores)], 0
        last = rank == self.k
        self.floor[rows[last]] = np.where(np.isnan(scores[last]), np.inf, scores[last])

    def result(self):
        """Batches of query, item, score, rank, whether the pair is marked if marks are given, and the kept columns."""
        for tile in range(len(self.tiles)):
            if self.waiting[tile]:
                self._merge(tile)
            for rows, items, scores in self.tiles[tile]:
                found, place = np.unique(items, return_inverse=True)
                keys = self._keys_of(found)
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
                columns = [self.keys.take(pa.array(rows)), keys.take(pa.array(place)), pa.array(scores), pa.array(rank, pa.int32())]
                if self.marked:
                    query, col = self.marked.among(keys)
                    columns.append(pa.array(np.isin(rows * len(found) + place, query * len(found) + col)))
                columns += [values.take(pa.array(rows)) for values in self.keep]
                yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])


def _packed(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _pack_items(batches):
    first = True
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"_first": [first], "_items": [_packed([batch])]})
            first = False


def _pack_queries(batches):
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        yield pa.RecordBatch.from_pydict({"_block": batches[0]["_block"].slice(0, 1), "_queries": [_packed(batches)]})


def pack_items(items: DataFrame) -> DataFrame:
    """``items`` in their present order, some thousands to a row, stored for any number of searches."""
    return checkpoint(items.mapInArrow(_pack_items, "_first boolean, _items binary"))


def _searcher(lists: Callable[[pa.Table], Lists]):
    def run(batches):
        blocks = {}
        for batch in batches:
            for block, queries, items in zip(batch["_block"].to_pylist(), batch["_queries"], batch["_items"]):
                if block not in blocks:
                    blocks[block] = lists(_unpacked(queries))
                blocks[block].add_items(_unpacked(items))
        for block in blocks.values():
            yield from block.result()

    return run


def search_packed(queries: DataFrame, packed: DataFrame, n_blocks: int, lists: Callable[[pa.Table], Lists], schema: str, parts: int = 1) -> DataFrame:
    """Show all packed items to each of ``n_blocks`` blocks of queries; ``lists`` makes a block's lists from its queries.

    A task has one block and one of ``parts`` parts of the items, which it reads in order. A query gets a list from every part.
    """
    dealt = queries.withColumn("_block", F.pmod(F.xxhash64("_q"), F.lit(n_blocks)).cast("int")).repartitionById(n_blocks, F.col("_block"))
    blocks = dealt.mapInArrow(_pack_queries, "_block int, _queries binary")
    pairs = packed.coalesce(parts).crossJoin(blocks.hint("shuffle_replicate_nl"))
    # the first items of a part bring the queries along
    return pairs.select("_block", F.when(F.col("_first"), F.col("_queries")).alias("_queries"), "_items").mapInArrow(_searcher(lists), schema)


def n_query_blocks(queries: DataFrame, n_queries: int, queries_per_block: int = DEFAULT_QUERIES_PER_BLOCK) -> int:
    cores = queries.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(n_queries / queries_per_block), min(cores, math.ceil(n_queries / MIN_QUERIES_PER_BLOCK)))


def _lists_of(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("_q").agg(F.collect_list("_i").alias(name))


def top_k_inner_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_key: str = "user_id",
    item_key: str = "track_id",
    exclude: DataFrame | None = None,
    items_per_block: int = DEFAULT_ITEMS_PER_BLOCK,
    queries_per_block: int = DEFAULT_QUERIES_PER_BLOCK,
    out_item_key: str | None = None,
    mark: DataFrame | None = None,
) -> DataFrame:
    """(query_key, rank, out_item_key, score): the k items with the largest inner product per query.

    ``queries`` has (query_key, features) and ``items`` (item_key, features), one row per key.
    ``exclude`` optionally holds (query_key, item_key) pairs that must not be returned; they are
    removed before the cut, so a list is full whenever enough other items remain.
    With ``mark``, (query_key, item_key) pairs too, a column ``marked`` tells which returned pairs are among them.
    Ranks run from 1; equal scores go to the smaller item key.
    """
    spark = queries.sparkSession
    out_item_key = out_item_key or item_key
    q = queries.where(F.col(query_key).isNotNull() & F.col("features").isNotNull()).select(
        F.col(query_key).alias("_q"), F.col("features").alias("_v")
    )
    it = items.where(F.col(item_key).isNotNull() & F.col("features").isNotNull()).select(
        F.col(item_key).alias("_i"), F.col("features").alias("_v")
    )
    n_items = it.count()
    q = checkpoint(q)
    n_queries = q.count()
    schema = f"_q {q.schema['_q'].dataType.simpleString()}, _i {it.schema['_i'].dataType.simpleString()}, score double, rank int"
    marked = ["marked"] if mark is not None else []
    schema += ", marked boolean" if marked else ""
    columns = [F.col("_q").alias(query_key), "rank", F.col("_i").alias(out_item_key), "score", *marked]
    if n_items == 0 or n_queries == 0 or k <= 0:
        return spark.createDataFrame([], schema).select(*columns)
    pairs_of = lambda df: df.select(F.col(query_key).alias("_q"), F.col(item_key).alias("_i")).where(F.col("_q").isNotNull() & F.col("_i").isNotNull())
    given = F.broadcast(q.select("_q")) if n_queries <= DEFAULT_QUERIES_PER_BLOCK else q.select("_q")
    if exclude is not None:
        seen = pairs_of(exclude).join(given, "_q", "left_semi")
        many = checkpoint(seen.groupBy("_q").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LONG_EXCLUSION).select("_q"))
        if not many.isEmpty():
            # few queries, as each has thousands of the pairs
            barred = seen.join(F.broadcast(many), "_q", "left_semi").distinct().groupBy("_i").agg(F.collect_list("_q").alias("_barred"))
            it = it.join(barred, "_i", "left")
            seen = seen.join(F.broadcast(many), "_q", "left_anti")
        q = q.join(_lists_of(seen, "_seen"), "_q", "left")
    if marked:
        q = q.join(_lists_of(pairs_of(mark).join(given, "_q", "left_semi"), "_marked"), "_q", "left")

    # the longest items come first, and those with a NaN or infinite element before them
    length = F.coalesce(norm("_v"), F.lit(float("nan")))
    order = [F.desc("_length"), F.asc("_i")]
    parts = math.ceil(n_items / items_per_block)
    ranged = it.withColumn("_length", length).repartitionByRange(max(parts, math.ceil(n_items / ITEMS_PER_PARTITION)), *order)
    packed = pack_items(ranged.sortWithinPartitions(*order).drop("_length"))
    scored = search_packed(q, packed, n_query_blocks(q, n_queries, queries_per_block), lambda block: Lists(block, k), schema, parts)
    if parts > 1:
        w = Window.partitionBy("_q").orderBy(F.col("score").desc(), F.col("_i").asc())
        scored = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
    return scored.select(*columns)
