"""Near-duplicate documents by n-gram Jaccard similarity: a chosen-path join.

A document is the set of its word n-grams, sketched by MinHash values. Starting from one bucket with
all texts, a bucket is split by the value at a coordinate that the bucket's path draws at random;
now and then two coordinates are drawn, which makes up for pairs that a split separates. Small buckets
are compared by brute force, large ones are split again, and the whole is repeated with other draws
until a pair at the threshold is missed with a chance below one in a thousand.

Comparing sketches only yields chains of candidates, which connected components turn into groups.
Within a group the n-gram sets themselves are compared, every text with every other, in blocks of
bounded size. Texts with the same words are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.storage import stored, with_own_names
from encore.llm.text import Texts, slices, span_hashes

COORDINATES = 64
RUNS = 8
SMALL = 4096  # texts that are compared by brute force
TWICE_DEPTH = 2  # splits that may draw two coordinates
MAX_DEPTH = 12
BLOCK = 1024  # texts on each side of an exact comparison


def shingles(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, each text's first one and the end of all, and a hash of each text's words.

    A text with fewer than n words is one n-gram of all its words; without words it has none.
    """
    joined = Texts(texts)
    begins, ends, starts = joined.words()
    words = joined.hashes(begins, ends)
    sizes = np.diff(starts)
    first, stop = np.repeat(starts[:-1], sizes), np.repeat(starts[1:], sizes)
    at = np.arange(len(words))
    keep = (at + n <= stop) | ((at == first) & (stop - first < n))
    grams = span_hashes(words, at[keep], np.minimum(at + n, stop)[keep])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return grams, kept[starts], span_hashes(words, starts[:-1], starts[1:])


def sketches(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, source, same, sketch): equal ``same`` means equal words; it is NULL for texts without words.

    ``source`` tells apart the texts of rows with equal ids.
    """

    def run(batches):
        factors = np.random.default_rng(5).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                grams, starts, whole = shingles(texts[a:b], n)
                some = np.flatnonzero(np.diff(starts))
                sketch = np.empty((len(some), COORDINATES), np.int32)
                for i, factor in enumerate(factors if len(some) else ()):
                    sketch[:, i] = (np.minimum.reduceat(grams * factor, starts[some]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                row = np.full(b - a, len(some))
                row[some] = np.arange(len(some))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * COORDINATES, pa.int32()), pa.array(sketch.reshape(-1)))
                take = pa.array(row, mask=row == len(some))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(2)[a:b], pa.array(whole[some].view(np.int64)).take(take), lists.take(take)], names=["doc_id", "source", "same", "sketch"]
                )

    return docs.select(id_col, text_col, F.xxhash64(text_col).alias("_source")).mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, source long, same long, sketch array<int>")


def _brute_force(least_equal: int):
    """Edges that connect the similar texts of each bucket; rows come sorted by bucket."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        node, text = table["node"].to_numpy(), table["same"].to_numpy()
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        label, edges = np.arange(len(node)), []
        for gap in range(1, SMALL):
            left = np.flatnonzero(node[gap:] == node[:-gap])
            if not len(left):
                break
            left = left[label[left] != label[left + gap]]
            for start in range(0, len(left), 1 << 14):
                part = left[start : start + (1 << 14)]
                close = part[(sketch[part] == sketch[part + gap]).sum(axis=1) >= least_equal]
                for i in close.tolist():
                    a, b = label[i], label[i + gap]
                    if a != b:
                        edges.append((text[i], text[i + gap]))
                        first = np.searchsorted(node, node[i])
                        bucket = label[first : first + SMALL]
                        bucket[bucket == max(a, b)] = min(a, b)
        found = np.array(edges, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            node = table["node"].to_numpy()
            cut = int(np.searchsorted(node, node[-1])) if len(node) else 0  # the last bucket may go on
            if cut:
                yield compare(table[:cut])
            rest = table[cut:]
        if rest is not None and len(rest):
            yield compare(rest)

    return run


def candidate_edges(texts: DataFrame, threshold: float) -> DataFrame:
    """(a, b): chains that connect texts whose sketches are alike, from a stored (same, sketch)."""
    odds = 1 / threshold - 1  # a second coordinate keeps the expected number of surviving pairs level

    def split(level: DataFrame, depth: int) -> DataFrame:
        draw = lambda salt: F.pmod(F.xxhash64("node", F.lit(depth), F.lit(salt)), F.lit(COORDINATES)).cast("int")
        child = lambda at: F.xxhash64("node", at, F.element_at("sketch", at + 1))
        # later splits only meet large groups of like texts, which many paths connect; copies must not pile up there
        twice = F.pmod(F.xxhash64("node", F.lit("twice")), F.lit(1000)) < (int(1000 * odds) if depth < TWICE_DEPTH else 0)
        nodes = F.when(twice & (draw(1) != draw(2)), F.array(child(draw(1)), child(draw(2)))).otherwise(F.array(child(draw(1))))
        return level.select("same", F.explode(nodes).alias("node"))

    # five standard deviations below the threshold
    least_equal = int(COORDINATES * threshold - 5 * math.sqrt(COORDINATES * threshold * (1 - threshold)))
    level = texts.withColumn("node", F.explode(F.array(*[F.lit(r).cast("long") for r in range(RUNS)])))
    edges = []
    for depth in range(MAX_DEPTH):
        members = split(level, depth)
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        members = stored(members.join(sizes, "node"), "buckets")
        small = members.where(F.col("size") <= SMALL).join(texts, "same").select("node", "same", "sketch")
        edges.append(small.repartition("node").sortWithinPartitions("node").mapInArrow(_brute_force(least_equal), "a long, b long"))
        large = members.where(F.col("size") > SMALL)
        if large.isEmpty():
            break
        level = large.join(texts, "same").select("node", "same", "sketch")
    else:
        # texts that so many splits have not told apart: the exact comparison takes them as they are
        edges.append(large.join(large.groupBy("node").agg(F.min("same").alias("b")), "node").select(F.col("same").alias("a"), "b"))
    found = edges[0]
    for more in edges[1:]:
        found = found.unionByName(more)
    return found


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts on the left and on the right have at least the threshold's Jaccard similarity."""
    used = np.unique(np.concatenate([left, right]))
    flat = np.concatenate([sets[i] for i in used])
    owner = np.repeat(np.arange(len(used)), [len(sets[i]) for i in used])
    _, gram, times = np.unique(flat, return_inverse=True, return_counts=True)
    common = times[gram] > 1  # an n-gram of one text alone is in no intersection
    order = np.argsort(gram[common], kind="stable")
    gram, owner = gram[common][order], owner[common][order]
    gram = np.cumsum(np.append(False, gram[1:] != gram[:-1])) if len(gram) else gram
    a, b = np.searchsorted(used, left), np.searchsorted(used, right)
    both = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        span = slice(*np.searchsorted(gram, [start, start + 4096]))
        held = np.zeros((len(used), min(4096, int(gram[-1]) + 1 - start)), np.float32)
        held[owner[span], gram[span] - start] = 1
        both += held[a] @ held[b].T
    size = np.array([len(sets[i]) for i in used], np.float32)
    return both >= np.float32(threshold) * (size[a][:, None] + size[b] - both) * np.float32(1 - 1e-6)


def _joined(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text on the left and on the right, the smallest text that any path of links leads to."""
    names, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    label, (row, col) = np.arange(len(names)), np.nonzero(linked)
    a, b = at[: len(left)][row], at[len(left) :][col]
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return names[label[at[: len(left)]]], names[label[at[len(left) :]]]


def _verify(n: int, threshold: float):
    """Exact links of every text within a tile: (same, label, links). Texts that links connect share a label."""

    def run(table: pa.Table) -> pa.Table:
        tile, side = table["tile"].to_numpy(), table["side"].to_numpy()
        same, copies = table["same"].to_numpy(), table["copies"].to_numpy()
        texts = table["text"].to_pylist()
        sets = []
        for a, b in slices(texts):
            grams, starts, _ = shingles(texts[a:b], n)
            sets += [np.unique(grams[x:y]) for x, y in zip(starts[:-1], starts[1:])]
        order = np.argsort(tile, kind="stable")
        out = [[], [], []]
        for rows in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            left, right = rows[side[rows] != 2], rows[side[rows] != 1]
            linked = _links(sets, left, right, threshold) & (same[left][:, None] != same[right])
            label, back = _joined(linked, same[left], same[right])
            out[0].append(same[left]), out[1].append(label), out[2].append(linked @ copies[right])
            if (side[rows] != 0).any():  # two different blocks: the right one has links too
                out[0].append(same[right]), out[1].append(back), out[2].append(copies[left] @ linked)
        return pa.table({k: pa.array(np.concatenate(v).astype(np.int64)) for k, v in zip(("same", "label", "links"), out)})

    return run


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links) for every row.

    ``n_links`` counts the other documents whose word n-gram sets have a Jaccard similarity of at least
    ``threshold``, exact copies included. ``class_id`` is the smallest id among the documents reached over
    links. A NULL or empty text has no links and is its own class. Rows with equal ids and texts are
    copies of each other. Words are compared unchanged.
    """
    sketched = stored(sketches(docs, n, id_col, text_col), "sketches")
    known = sketched.where(F.col("same").isNotNull())
    texts = stored(known.groupBy("same").agg(F.any_value("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "source")).alias("first")), "texts")
    groups = components(candidate_edges(texts.select("same", "sketch"), threshold))

    # tiles: a group of up to BLOCK texts is one; larger groups are compared block by block
    sized = groups.join(groups.groupBy("label").agg(F.count(F.lit(1)).alias("size")), "label")
    sized = sized.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2)
    bundles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    tiles = sized.withColumn("other", F.explode(others)).select(
        F.col("id").alias("same"), F.xxhash64("label", low, high).alias("tile"), side.alias("side"), "blocks"
    )
    bundle = F.when(F.col("blocks") > 1, F.col("tile")).otherwise(F.pmod("tile", F.lit(bundles)))
    wanted = tiles.join(texts.select("same", "copies", "first"), "same").withColumn("bundle", bundle)
    sources = wanted.select("same", "first.*").distinct()
    held = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_source"))
    held = held.join(sources, (F.col("_source") == F.col("source")) & F.col("_id").eqNullSafe(F.col("doc_id"))).select("same", "text").dropDuplicates(["same"])
    linked = stored(
        wanted.select("same", "tile", "side", "copies", "bundle").join(held, "same").groupBy("bundle").applyInArrow(_verify(n, threshold), "same long, label long, links long"),
        "links",
    )
    classes = components(linked.select(F.col("same").alias("a"), F.col("label").alias("b")))
    links = linked.groupBy("same").agg(F.sum("links").alias("links"))
    whole = texts.select("same", "copies", F.col("first.doc_id").alias("first_id")).join(links, "same", "left").join(classes.withColumnRenamed("id", "same"), "same", "left")
    whole = whole.withColumn("label", F.coalesce("label", "same"))
    first = whole.groupBy("label").agg(F.min("first_id").alias("class_id"))
    result = whole.join(first, "label").select("same", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.join(result, "same", "left").select(
        F.col("doc_id").alias(id_col), F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


@with_own_names()
def one_of_each(docs: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of :func:`similar_documents`: the one with the smallest id.

    Of rows that repeat an id within a class one stays. Texts without words are no copies of each other and all stay.
    """
    found = similar_documents(docs, n, threshold, id_col, text_col)
    keep = found.where(F.col("class_id").eqNullSafe(F.col(id_col))).groupBy(F.col(id_col).alias("_kept")).agg(F.max("n_links").alias("_links"))
    left = docs.join(keep, F.col(id_col).eqNullSafe(F.col("_kept")))
    # only rows with equal ids can still be copies; they are told apart by their words
    words = F.xxhash64(F.regexp_replace(F.trim(F.regexp_replace(text_col, r"[\x20\x09-\x0D]+", " ")), r"^$", ""))
    unique = F.when(F.col("_links") > 0, words)
    order = Window.partitionBy("_kept", unique).orderBy(F.xxhash64(text_col))
    repeated = left.withColumn("_copy", F.row_number().over(order))
    return repeated.where((F.col("_copy") == 1) | (F.col("_links") == 0)).select(*[F.col(f"`{c}`") for c in docs.columns])
