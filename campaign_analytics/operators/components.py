"""Groups of rows that belong together through any number of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C
from campaign_analytics.operators.skew import lookup_join


def connected_components(edges: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` has two columns of node ids. In turn, each node hands its larger
    neighbours to the smallest one it knows, then each node points all its smaller
    neighbours to their smallest (the alternating star method). The number of
    rounds grows with the logarithm of the graph's size. ``written`` writes a table
    under a name and returns it read again, which keeps each round's plan short.
    Self-loops are ignored. Returns ``node`` and ``component``.
    """
    a, b = edges.columns
    stars = written(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    state = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = written(small.union(least).distinct(), "stars")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(stars.select("b", "b").distinct())


def product_groups(variants: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The real product of every variant, named by its smallest variant id.

    Variants belong together if they have the same product id, or the same SKU but for
    case and outer blanks, and so do all that such links reach. Each variant is linked
    to the first of its product and to the first of its SKU, so the links grow with the
    variants and not with the pairs of a group. Missing ids and blank SKUs link nothing.
    """
    def to_first(key) -> DataFrame:
        keyed = variants.select("id", key.alias("key")).where(F.col("key").isNotNull() & (F.col("key").cast("string") != ""))
        first = keyed.groupBy("key").agg(F.min("id").alias("first"))
        return lookup_join(keyed, first, "key", "id", "inner").select("id", "first")

    groups = connected_components(to_first(F.col("product_id")).union(to_first(C.trimmed_lower("sku"))), written)
    return variants.select(F.col("id").alias("node")).join(groups, "node", "left") \
        .select(F.col("node").alias("variant_id"), F.coalesce("component", "node").alias("group_id"))
