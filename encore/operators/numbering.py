"""Consecutive numbering of rows in a total order, without the driver or a single task.

An unpartitioned ``row_number()`` window sends every row to one task, and ``StringIndexer``
holds every label on the driver. Instead rows are range-partitioned on the order key, sorted
within partitions and counted; per-partition offsets (one row per partition) are then added to
each row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be a total order.

    The range-partitioned, sorted rows are checkpointed, because range boundaries are sampled
    and a recomputation must see the same partitions as the counts taken from them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33)
    )
    ranged = checkpoint(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition: a bounded broadcast
    return ranged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + F.col("_local") + F.lit(start)).alias(name)
    )
