"""Merkle fixity audit of WARC archives that are kept in several copies.

Records are hashed, and the hashes of ordered offset ranges of an archive are hashed in turn, 256
ranges to the next larger one, up to one root for each archive and, over ranges of archives, one
root for the whole collection. Two copies with the same root are equal. Where roots differ, only
the children of differing nodes are compared, level by level, so the search touches a few nodes
for each corrupted record and not the whole tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.session import checkpoint

LEAF_BITS = 16  # a leaf range covers 64 KiB of offsets
FAN_BITS = 8
OFFSET_BITS = 40  # archives of up to 1 TiB
ARCHIVE_BITS = 24


def warc_records(pages: DataFrame, archives: int, url_col: str = "url", body_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """(archive, offset, record) with one uncompressed WARC resource record for every page.

    Pages are dealt to ``archives`` files by id and stand in id order there; a record's offset is the
    length of all before it. A NULL url or body is written as empty. The order of repeated ids
    follows their content.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    body = F.encode(text(body_col), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), text(url_col),
        F.lit("\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws("\n", text(id_col), text(url_col)), 256),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    archive = F.pmod(F.xxhash64(id_col, url_col), F.lit(archives)).cast("int")
    made = pages.select(archive.alias("archive"), F.col(id_col).alias("_id"), record.alias("record"))
    inside = Window.partitionBy("archive").orderBy("_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.octet_length("record").cast("long")
    return made.select("archive", (F.sum(size).over(inside) - size).alias("offset"), "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, length, hash): the leaves of the tree. Repeated rows count once."""
    length = F.coalesce(F.octet_length("record"), F.lit(-1)).cast("long")
    hashed = records.select("archive", "offset", length.alias("length"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    return hashed.where(F.col("archive").isNotNull() & F.col("offset").isNotNull()).distinct()


def _levels() -> list[tuple[int, Column]]:
    """The node of each level as one number: offset ranges within an archive, then ranges of archives."""
    place = F.shiftleft(F.col("archive").cast("long"), OFFSET_BITS) + F.col("offset")
    shifts = [*range(LEAF_BITS, OFFSET_BITS, FAN_BITS), *range(OFFSET_BITS, OFFSET_BITS + ARCHIVE_BITS, FAN_BITS), 63]
    return [(s, F.shiftright(place, s)) for s in shifts]


def merkle_tree(leaves: DataFrame) -> DataFrame:
    """(level, node, parent, hash) for every offset range that holds records; the root has the last level."""
    steps = _levels()
    shift, node = steps[0]
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "hash")))
    now = stored(leaves.groupBy(node.alias("node")).agg(F.sha2(F.to_json(ordered), 256).alias("hash")), "hash-ranges")
    levels = []
    for level, above in enumerate([*steps[1:], None]):
        up = F.shiftright("node", above[0] - shift) if above else F.lit(None).cast("long")
        now = now.select(F.lit(level).alias("level"), "node", up.alias("parent"), "hash")
        levels.append(now)
        if above:
            shift = above[0]
            children = F.array_sort(F.collect_list(F.struct("node", "hash")))
            now = now.groupBy(F.col("parent").alias("node")).agg(F.sha2(F.to_json(children), 256).alias("hash"))
    return reduce(DataFrame.unionByName, levels)


def differing_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, length, status, expected, found) for each record in which the copies differ.

    Both tables have (archive, offset, record); extra columns are not read. ``status`` is 'changed',
    'missing' (only the first has a record there) or 'extra'. Equal copies, two empty ones included, give no
    row. A NULL record differs from an empty one. Several different records at one offset are
    compared in the order of their hashes.
    """
    leaves = [stored(record_hashes(side), "record-hashes") for side in (primary, replica)]
    trees = [stored(merkle_tree(side), "hash-tree") for side in leaves]
    top = len(_levels()) - 1
    suspects = None
    for level in range(top, -1, -1):
        left, right = (
            t.where(F.col("level") == level).select("node", "parent", F.col("hash").alias(name)) for t, name in zip(trees, ("_a", "_b"))
        )
        if suspects is not None:
            left, right = (side.join(suspects, F.col("parent") == F.col("suspect"), "left_semi") for side in (left, right))
        both = left.drop("parent").join(right.drop("parent"), "node", "full").where(~F.col("_a").eqNullSafe(F.col("_b")))
        suspects = checkpoint(both.select(F.col("node").alias("suspect")))  # a few nodes; the next level starts from them
    leaf = _levels()[0][1]
    place = Window.partitionBy("archive", "offset").orderBy("hash", "length")
    sides = [
        side.join(suspects, leaf == F.col("suspect"), "left_semi")
        .withColumn("_n", F.row_number().over(place))
        .select("archive", "offset", "_n", F.col("length").alias(f"_length{i}"), F.col("hash").alias(f"_hash{i}"))
        for i, side in enumerate(leaves)
    ]
    status = F.when(F.col("_hash1").isNull(), "missing").when(F.col("_hash0").isNull(), "extra").otherwise("changed")
    same = F.col("_hash0").eqNullSafe(F.col("_hash1")) & F.col("_length0").eqNullSafe(F.col("_length1"))
    return sides[0].join(sides[1], ["archive", "offset", "_n"], "full").where(~same).select(
        "archive", "offset", F.coalesce("_length0", "_length1").alias("length"), status.alias("status"),
        F.col("_hash0").alias("expected"), F.col("_hash1").alias("found"),
    )
