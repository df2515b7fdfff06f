"""Mixing the sources of a corpus to target weights, in blocks of equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.llm.staging import staged
from campaign_analytics.operators.broadcast import broadcast_small

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Each source's target number of words.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources in
    code-point order, null last, take the weights in turn and divide ``share``
    times all words. No target exceeds ``most`` times its source; the excess goes
    to the others by weight. With the sources in order of (limit / weight), the
    words per unit of weight rise while sources fill up and fall after, so their
    highest value is the final one. The windows run over one row per source.
    """
    everything = Window.partitionBy()
    named = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = (F.col("source_no") - 1) % len(weights) + 1
    filled = named.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        filled.withColumn("level", left / open_weight)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def apportion(cells: DataFrame, group: Sequence[str], cell: str, votes: str, seats: str) -> DataFrame:
    """Adds ``quota``: the cell's whole number of seats by the Sainte-Laguë method.

    Seats go to the highest quotients votes / 1, votes / 3, votes / 5, ... A divisor
    that surely hands out too few gives nearly all seats by rounding; only the
    next quotients of each cell are then listed and ranked, about two per cell.
    ``seats`` is the same number in all rows of a group.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(votes).over(whole)
    sure = F.col(seats) - F.ceil(n / 2)
    given = F.when((sure > 0) & (total > 0), F.floor(F.col(votes) * sure / total + 0.5)).otherwise(0).cast("long")
    start = cells.withColumn("given", given).withColumn("n_cells", n).withColumn("all_votes", total) \
        .withColumn("open", F.when(F.col("all_votes") > 0, F.col(seats) - F.sum("given").over(whole)).otherwise(F.lit(0)))
    most = F.least(F.col("open"), F.ceil(F.col(votes) / F.col("all_votes") * (F.col("open") + F.col("n_cells"))) + 1)
    next_ones = (
        start.where((F.col("open") > 0) & (F.col(votes) > 0))
        .select(*group, cell, "open", votes, "given", F.explode(F.sequence(F.lit(1).cast("long"), most.cast("long"))).alias("k"))
        .withColumn("quotient", F.col(votes) / (2 * (F.col("given") + F.col("k")) - 1))
        .withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("quotient"), cell)))
        .where(F.col("place") <= F.col("open"))
        .groupBy(*group, cell).agg(F.count(F.lit(1)).alias("more"))
    )
    return start.join(next_ones, [*group, cell], "left") \
        .withColumn("quota", F.col("given") + F.coalesce("more", F.lit(0))) \
        .drop("given", "n_cells", "all_votes", "open", "more")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                block_words: int = 32, shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    A source's documents are dealt into shards of about ``shard_words`` words by a
    seeded hash, so a large source spreads over many tasks. Blocks of
    ``block_words`` words are apportioned to the sources by their targets (see
    ``source_targets``) and then to each source's shards by size. In a shard the
    documents lie end to end in seeded order; the shard gives whole passes and,
    for the rest of its quota, a run of blocks from a seeded start. The same input
    gives the same mix, whatever its partitioning.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source) and
    ``taken``. A null text has no words and gives nothing; a null source is a
    source of its own. Repeated rows are documents of their own. Other columns
    are ignored.
    """
    sized = staged(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix_sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = staged(
        apportion(targets.withColumn("one", F.lit(1)).withColumn("seats", blocks), ["one"], "source_no", "target", "seats")
        .select("source", "source_no", "source_size", "target", F.col("quota").alias("source_quota")), "mix_sources")

    order = F.xxhash64("doc_id", F.lit(seed))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    dealt = (
        sized.withColumnRenamed("source", "doc_source")
        .join(broadcast_small(sources), F.col("doc_source").eqNullSafe(F.col("source")))
        .withColumn("order", order)
        .withColumn("shard", F.pmod(F.xxhash64("order"), shards).cast("long"))
        .select("doc_id", "size", "order", "source_no", "source_size", "target", "source_quota", "shard")
    )
    quotas = apportion(
        dealt.groupBy("source_no", "shard", "source_quota").agg(F.sum("size").alias("shard_size")),
        ["source_no"], "shard", "shard_size", "source_quota",
    ).select("source_no", "shard", "shard_size", "quota")

    size, first, total = F.col("size"), F.col("first"), F.col("shard_size")
    words = F.least(F.col("quota") * block_words, total * most)
    n_blocks = F.ceil(total / block_words)
    start = F.pmod(F.xxhash64("source_no", "shard", F.lit(seed)), F.greatest(n_blocks, F.lit(1))) * block_words
    rest = F.col("rest")
    overlap = lambda a, b: F.greatest(F.lit(0), F.least(first + size, b) - F.greatest(first, a))
    in_order = Window.partitionBy("source_no", "shard").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn("first", F.sum("size").over(in_order) - size)
        .join(quotas, ["source_no", "shard"])
        .withColumn("passes", F.when(total > 0, F.floor(words / total)).otherwise(0))
        .withColumn("rest", words - F.col("passes") * total)
        .withColumn("start", start)
        .withColumn("taken", F.col("passes") * size + overlap(F.col("start"), F.least(F.col("start") + rest, total))
                    + overlap(F.lit(0), F.col("start") + rest - total))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
    )
