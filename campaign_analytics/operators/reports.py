"""Small reports over cleaned listings: counts by type, the calendar, price profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def campaigns_by_type(listings: DataFrame) -> DataFrame:
    """Distinct campaigns per type. Distinct pairs first, so a NULL id would still count once."""
    return listings.select("type", "campaign_id").distinct().groupBy("type").count()


def listings_by_type(df: DataFrame) -> DataFrame:
    """Rows per type, repeats included."""
    return df.groupBy("type").count()


def campaign_calendar(listings: DataFrame) -> DataFrame:
    """Distinct campaigns with name and effective start, in ascending start."""
    return listings.select("campaign_id", "name", "start").distinct().orderBy("start")


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_quantiles(df: DataFrame, cols, probabilities=DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``cols``, one row per probability, in one aggregation pass.

    ``percentile_approx`` keeps a bounded sketch per partition, so memory does not
    grow with the data; ``accuracy`` 10,000 bounds the rank error by n / 10,000.
    """
    probs = F.array(*[F.lit(p) for p in probabilities])
    wide = df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols
    ])
    empty = F.array_repeat(F.lit(None).cast("double"), len(probabilities))
    rows = F.arrays_zip(probs.alias("q"), *[F.coalesce(F.col(c), empty).alias(c) for c in cols])
    return wide.select(F.inline(rows)).select(F.col("q").cast("double").alias("q"), *cols)


def exact_quantiles(df: DataFrame, cols, probabilities) -> DataFrame:
    """Exact quantiles of ``cols`` as rows ``(column_index, q, value)``.

    The quantile q of a column is its smallest value v with at least a fraction q of
    the non-NULL values at or below v. A column without values gives no rows.

    The work is spread out and no task holds a whole column. Values are counted per
    distinct value (partial aggregation before the shuffle, so a hot value is one
    row). The distinct values are range-partitioned into contiguous value blocks,
    and only the block totals, one row per block, pass through an ordered window to
    get the rank offset of each block. Each quantile's rank falls in exactly one
    block, and only that block's distinct values are ordered to find the answer.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("column_index"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)
    ])
    counts = (
        df.select(F.inline(pairs)).where(F.col("v").isNotNull())
        .groupBy("column_index", "v").agg(F.count(F.lit(1)).alias("n"))
    )
    blocks = (
        counts.repartitionByRange("column_index", "v")
        .groupBy("column_index", F.spark_partition_id().alias("block"))
        .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("block_rows"))
    )
    by_lo = Window.partitionBy("column_index").orderBy("lo")
    blocks = blocks.select(
        "column_index", "lo", "hi", "block_rows",
        F.coalesce(F.sum("block_rows").over(by_lo.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"),
        F.sum("block_rows").over(Window.partitionBy("column_index")).alias("total"),
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    # Rank of the answer: the first position whose running count reaches q * total.
    targets = (
        blocks.select("*", F.explode(probs).alias("q"))
        .withColumn("k", F.greatest(F.ceil(F.col("q") * F.col("total")), F.lit(1)))
        .where((F.col("before") < F.col("k")) & (F.col("k") <= F.col("before") + F.col("block_rows")))
        .select("column_index", "q", "lo", "hi", "before", "k")
    )
    # One target block per column and probability: the broadcast side has at most
    # len(cols) * len(probabilities) rows whatever the data size.
    t = F.broadcast(targets).alias("t")
    c = counts.alias("c")
    in_block = c.join(
        t,
        (F.col("c.column_index") == F.col("t.column_index")) & F.col("c.v").between(F.col("t.lo"), F.col("t.hi")),
    ).select(F.col("t.column_index").alias("column_index"), "t.q", "t.before", "t.k", "c.v", "c.n")
    running = Window.partitionBy("column_index", "q").orderBy("v")
    return (
        in_block.withColumn("rank_to", F.col("before") + F.sum("n").over(running))
        .where(F.col("rank_to") >= F.col("k"))
        .groupBy("column_index", "q").agg(F.min("v").alias("value"))
    )
