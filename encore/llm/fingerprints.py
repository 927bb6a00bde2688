"""Fingerprints of documents, of edited versions of them, and of their neighbours in id order."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.order_minhash import MAX_TEXTS, as_text, likeness, signatures
from encore.llm.text import SLICE_CHARS

LOWEST = -(1 << 63)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, _copy) in partitions where each document stands before the next one by descending id.

    Ids are cut into ranges at quantiles that are ids themselves. The first document of a range is copied
    behind the last of the range before it, and the very first behind the very last. Texts are thus
    exchanged once, and no task sees more than its ranges. NULL ids come last; equal ids follow their text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    cuts = docs.select(key.alias("k")).agg(F.percentile_approx("k", [i / parts for i in range(1, parts)] or [1.0], 10000), F.max("k")).first()
    if cuts[1] is None:
        return docs.select(id_col, text_col, F.lit(False).alias("_copy"))
    tops = sorted({cuts[1], *cuts[0]})  # the highest id of each range
    n = len(tops)
    steps = F.array(*[F.lit(1 << s) for s in reversed(range(n.bit_length()))])
    limits = F.array(*[F.lit(t).cast("long") for t in tops])
    # binary search for the number of tops below the key
    below = F.aggregate(steps, F.lit(0), lambda at, s: F.when((at + s <= n) & (F.try_element_at(limits, at + s) < F.col("_key")), at + s).otherwise(at))
    ranged = docs.select(id_col, text_col, key.alias("_key")).withColumn("_range", below)
    place = lambda r, copy: F.struct(r.cast("int").alias("range"), F.lit(copy).alias("copy"))
    is_top = F.element_at(limits, F.col("_range") + 1) == F.col("_key")
    both = F.when(is_top, F.array(place(F.col("_range"), False), place((F.col("_range") + 1) % n, True))).otherwise(F.array(place(F.col("_range"), False)))
    placed = ranged.withColumn("_at", F.explode(both))
    return (
        placed.repartition(parts, "_at.range")
        .sortWithinPartitions("_at.range", "_at.copy", F.col("_key").desc(), F.xxhash64(text_col))
        .select(id_col, text_col, F.col("_at.copy").alias("_copy"))
    )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) for every row.

    The edited text takes its last third from the next document by descending id; after the last comes
    the first, and a single document follows itself. A NULL text is empty. Repeated rows are separate
    documents. An empty table gives no row.
    """

    def results(rows: list[tuple]) -> pa.RecordBatch:
        """All rows but the last, which is only looked at."""
        own = [r[1] for r in rows]
        changed = [edited(a, b) for a, b in zip(own, own[1:])]
        found = signatures(own + changed)
        mine, after, new = found[: len(changed)], found[1 : len(own)], found[len(own) :]
        keep = np.flatnonzero([not r[2] for r in rows[:-1]])
        pick = lambda values: [values[i] for i in keep]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(pick([r[0] for r in rows]), kind),
                pa.array(pick([len(t) for t in own]), pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in pick(changed)], pa.string()),
                pa.array(as_text(mine[keep]), pa.string()),
                pa.array(as_text(new[keep]), pa.string()),
                pa.array(likeness(mine, new)[keep]),
                pa.array(likeness(mine, after)[keep]),
            ],
            names=[id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    kind = pa.int64() if docs.schema[id_col].dataType.simpleString() == "bigint" else None

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if row[2] and rows and rows[-1][2]:
                    continue  # a second copy of a repeated first document
                rows.append((row[0], row[1] or "", row[2]))
                size += len(rows[-1][1])
                if len(rows) > 1 and (size > SLICE_CHARS // 2 or len(rows) >= MAX_TEXTS // 2):
                    yield results(rows)
                    rows, size = rows[-1:], len(rows[-1][1])
        if len(rows) > 1:
            yield results(rows)

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_id_order(docs, id_col, text_col).mapInArrow(run, schema)
