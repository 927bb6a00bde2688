"""Mixing sources to target weights with whole-number quotas of equal-token blocks.

Each source's documents stand in a seeded order and are read as one stream of blocks of equal
size. Sainte-Lague apportionment deals the blocks of the mix to the sources: the next block always
goes to the source with the highest quotient target / (2 * blocks so far + 1). That makes the
quotas whole numbers which stay closest to the targets, and the quotas of any first part of the mix
(its first shards) follow the same proportions. A source then gives its quota from a seeded block
onwards, going round: every document is used whole as often as the stream is passed in full, and
only the documents at the two ends of the last, partial pass are cut.

Positions in the streams come from sums per source and hash range, so a source that holds most of
the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored, with_own_names

WORD = r"[^\x20\x09-\x0D]+"
HASH_RANGES = 4096
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Weights go to the sources in code point order, NULL last, and repeat. Targets share ``share``
    times all tokens by weight. A target stops at ``most`` times its source's size and the excess
    goes to the others by weight until none is above, which is the same as one common factor for all
    sources that stay below: sorted by capacity per weight, the first source that the factor does
    not fill ends the search.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    table = sizes.withColumn("_weight", given).withColumn("_most", F.col("source_size") * most)
    table = table.withColumn("_per_weight", F.col("_most") / F.col("_weight"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    table = table.withColumn("_factor", left / weight_left)
    factor = F.max(F.when(F.col("_factor") <= F.col("_per_weight"), F.col("_factor"))).over(everything)
    target = F.least("_most", F.coalesce(F.col("_weight") * factor, F.col("_most")))
    return table.select("source", "source_size", target.alias("target"))


def block_quotas(targets: DataFrame, block: int, most: float) -> DataFrame:
    """``targets`` with ``blocks``, the quota of each source: Sainte-Lague over all blocks of the mix.

    With S sources and H blocks, every source surely gets what a divisor slightly too large gives
    it; at most S blocks are then left, and these go to the highest quotients. A source with a target
    too small for any block gets one all the same, so that none is missing from the mix.
    """
    everything = Window.partitionBy()
    total, n = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    table = targets.withColumn("_part", F.coalesce(F.try_divide(F.col("target"), total), F.lit(0.0))).withColumn("_n", n)
    table = table.withColumn("_all", F.round(total / block).cast("long"))
    sure = F.greatest(F.lit(0), F.floor(F.col("_part") * (F.col("_all") - F.col("_n") / 2) + 0.5) - 1)
    table = table.withColumn("_sure", sure.cast("long"))
    left = F.col("_all") - F.sum("_sure").over(everything)
    # the quotients that can still win: those up to a divisor slightly too small
    chances = F.sequence(F.lit(1), F.ceil(F.col("_part") * F.col("_n")).cast("int") + 3)
    seats = table.withColumn("_left", left).select("source", "target", "_left", "_sure", F.explode(chances).alias("_seat"))
    quotient = F.col("target") / (2 * (F.col("_sure") + F.col("_seat")) - 1)
    rank = F.row_number().over(Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "_seat"))
    won = seats.where(F.col("target") > 0).withColumn("_rank", rank).where(F.col("_rank") <= F.col("_left"))
    won = won.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_won"))
    capacity = F.floor(F.ceil(F.col("source_size") / block) * most).cast("long")
    least = F.when(F.col("target") > 0, 1).otherwise(0)
    blocks = F.least(F.greatest(F.col("_sure") + F.coalesce("_won", F.lit(0)), least), capacity)
    return table.join(won, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", "target", blocks.alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 32,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, whole, skip, part, skip2, part2) for every document.

    ``size`` counts words (NULL text: 0); ``taken`` is how many words the mix takes, repeats counted, at
    most ``most`` (a whole number of passes) times ``size``. The document is used ``whole`` times in full
    and then ``part`` words after ``skip`` words, and ``part2`` after ``skip2`` when the last pass wraps round
    inside it. Repeated rows are separate documents. Documents with a NULL source are a source of their
    own. Without any word nothing is taken. Reruns give the same rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    sized = stored(docs.select("doc_id", "source", size.alias("size"), order.alias("_order")), "sizes")
    sized = sized.withColumn("_range", F.pmod("_order", F.lit(HASH_RANGES)))
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_in_range"))
    ranges = ranges.withColumn("_before", F.sum("_in_range").over(Window.partitionBy("source").orderBy("_range")) - F.col("_in_range"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    quotas = block_quotas(targets, block, most)
    ranges = ranges.select(F.col("source").alias("_source"), F.col("_range").alias("_its_range"), "_before")
    quotas = quotas.withColumnRenamed("source", "_of")
    placed = (
        ranges.join(quotas, F.col("_source").eqNullSafe(F.col("_of")))
        .join(sized, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_its_range") == F.col("_range")))
    )
    inside = Window.partitionBy("source", "_range").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_end", F.col("_before") + F.sum("size").over(inside)).withColumn("_begin", F.col("_end") - F.col("size"))

    there = F.ceil(F.col("source_size") / block)  # blocks in one pass; the last one may be short
    placed = placed.withColumn("whole", F.coalesce(F.floor(F.try_divide(F.col("blocks"), there)), F.lit(0)).cast("long"))
    rest = F.col("blocks") - F.col("whole") * there
    first = F.when(there > 0, F.pmod(F.xxhash64(F.lit(seed), "source"), there)).otherwise(0)
    from_word, to_word = first * block, F.least(first + rest, there) * block
    wrapped = F.greatest(first + rest - there, F.lit(0)) * block

    def overlap(a: Column, b: Column) -> tuple[Column, Column]:
        start = F.greatest(F.col("_begin"), a)
        length = F.greatest(F.least(F.col("_end"), b) - start, F.lit(0)).cast("long")
        return F.when(length > 0, start - F.col("_begin")).otherwise(0).cast("long"), length

    (skip, part), (skip2, part2) = overlap(from_word, to_word), overlap(F.lit(0), wrapped)
    taken = F.col("whole") * F.col("size") + part + part2
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "whole",
        skip.alias("skip"), part.alias("part"), skip2.alias("skip2"), part2.alias("part2"), "_order",
    )


@with_own_names()
def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as often as ``mix`` takes them: whole copies, and for a last partial pass the words it takes.

    ``mix`` is what :func:`mix_sources` returns for the same rows. Cut texts have their words joined by one
    space and their ``n_chars`` adapted, if there is such a column. Documents that the mix leaves out are gone.
    """
    key = F.xxhash64(F.lit(SEED), "doc_id", F.xxhash64("text"))
    # rows with the same id and text are numbered on both sides, so that each finds its own part of the plan
    copy = F.row_number().over(Window.partitionBy("_key", "_of").orderBy("_key"))
    given = docs.withColumn("_key", key).withColumn("_of", F.xxhash64("doc_id")).withColumn("_copy", copy)
    plan = mix.select(F.col("_order").alias("_key"), F.xxhash64("doc_id").alias("_of"), "taken", F.struct("whole", "size", "skip", "part", "skip2", "part2").alias("_use"))
    plan = plan.withColumn("_number", copy).where(F.col("taken") > 0).drop("taken")
    # not a join key, as the rows would then be dealt out a second time
    joined = given.join(plan, ["_key", "_of"]).where(F.abs(F.col("_copy") - F.col("_number")) < 1)
    use = lambda skip, part: F.struct(F.col(f"_use.{skip}").alias("skip"), F.col(f"_use.{part}").alias("part"))
    everything = F.struct(F.lit(0).cast("long").alias("skip"), F.col("_use.size").alias("part"))
    pieces = F.filter(F.array(use("skip", "part"), use("skip2", "part2")), lambda p: p["part"] > 0)
    used = joined.withColumn("_piece", F.explode(F.concat(F.array_repeat(everything, F.col("_use.whole").cast("int")), pieces)))
    cut = F.col("_piece.part") < F.col("_use.size")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    some = F.array_join(F.slice(words, (F.col("_piece.skip") + 1).cast("int"), F.col("_piece.part").cast("int")), " ")
    used = used.withColumn("text", F.when(cut, some).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        used = used.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return used.select(*[F.col(f"`{c}`") for c in docs.columns])
