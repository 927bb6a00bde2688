"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents become token ids with an end token; only those longer than a sequence are cut. Pieces
are then placed by the sum-of-squares rule, largest first: among the open sequences that have room,
take the residual gap whose use makes the sum of squared counts of open sequences per gap smallest.
Many sequences with the same gap are hard to fill, so the rule spreads the gaps. A new sequence is
opened only when a piece fits nowhere.

Placing needs lengths alone. Pieces are dealt at random into groups of bounded size that are packed
independently, so no task grows with the corpus; each group leaves a few sequences partly empty.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bpe import Encoder, Vocabulary
from encore.llm.storage import stored
from encore.llm.text import slices, worker_cache

GROUP_PIECES = 1 << 16


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; all but the first are full."""
    first = n_tokens % capacity or capacity
    return [(0, min(first, n_tokens)), *((at, capacity) for at in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): every document's tokens in pieces of at most ``capacity``.

    ``ids`` holds unsigned 32-bit little-endian integers. A NULL or empty text is the end token alone.
    Repeated rows and NULL ids are kept row by row; columns other than id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = f"encode {hash(tokenizer_json)}"

    def run(batches):
        encoder = worker_cache(key, lambda: Encoder(Vocabulary(shared.value)))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                ids, starts = encoder.encode(texts[a:b])
                raw, end = ids.astype("<u4").tobytes(), np.array([end_id], "<u4").tobytes()
                rows = []
                for i, (at, stop) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                    for piece, (start, length) in enumerate(cut(stop - at + 1, capacity)):
                        last = start + length > stop - at
                        data = raw[4 * (at + start) : 4 * (at + start + length - last)] + end * last
                        rows.append((a + i, piece, start, length, data))
                row, piece, start, length, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece, by the sum-of-squares rule."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    opened = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        there = count[size:]
        # moving one sequence from gap g to g - size changes the sum by 2 (count[g - size] - count[g] + 1)
        change = np.where(there > 0, 2 * (count[: capacity + 1 - size] - there) + 2, np.iinfo(np.int64).max)
        if there[0]:
            change[0] = 1 - 2 * there[0]  # a full sequence is not open any more
        gap = size + int(change.argmin())
        if count[gap]:
            at = opened[gap].pop()
            count[gap] -= 1
        else:
            at, gap, n = n, capacity, n + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            opened[gap - size].append(at)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Lengths run from 1 to ``capacity``.

    ``pieces`` must be a stored table, since its rows are counted first and then dealt into groups.
    An empty table gives an empty table.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = place(table["length"].to_numpy(), capacity)
        group = table["_group"].to_numpy()
        return table.drop_columns("_group").append_column("sequence_id", pa.array(group << 32 | sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2, tokens: bool = True) -> DataFrame:
    """Each piece of each document with its tokens and its place: (doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids).

    ``ids`` holds unsigned 32-bit little-endian integers and ``ids_crc32`` their checksum. Without ``tokens`` only the
    places and checksums are stored and returned.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, end_id).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if not tokens:
        return pack(stored(pieces.select(columns), "pieces"), capacity)
    pieces = stored(pieces.select(*columns, "ids", F.monotonically_increasing_id().alias("_row")), "pieces")
    # only lengths are gathered into groups; the tokens meet their places afterwards
    places = pack(pieces.select("_row", "length"), capacity).drop("length")
    return pieces.join(places, "_row").select(*columns, "sequence_id", "offset", "ids")
