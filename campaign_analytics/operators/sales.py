"""Sold lines: validation, quarantine and sales rollups.

A few campaign products hold a large share of all lines. Lines are first made
distinct by ``line_item_id`` (a uniform key) and then counted per campaign
product with partial aggregation, so a hot product never lands whole in one
task. Campaign-level rollups sum those per-product counts: a line belongs to
exactly one product and a product to one campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C
from campaign_analytics.operators.broadcast import DEFAULT_BROADCAST_BYTES, broadcast_small
from campaign_analytics.operators.distinct import one_per_key, tasks_for
from campaign_analytics.operators.skew import lookup_join

SOLD_LINE_COLUMNS = ["line_item_id", "campaign_product_id", "sales_channel_id", "sold_ts"]

SOLD_LINE_REASONS = ("unknown_product", "null_channel", "unknown_channel")


def distinct_lines(facts: DataFrame) -> DataFrame:
    """One row per line id; copies of a line are identical, so any copy stands for it."""
    return one_per_key(facts, "line_item_id").select(*SOLD_LINE_COLUMNS)


def lines_with_copies(facts: DataFrame) -> DataFrame:
    """One row per line id with ``copies``, the number of input rows carrying it."""
    return facts.repartition(tasks_for(facts), "line_item_id").groupBy("line_item_id").agg(
        F.any_value("campaign_product_id").alias("campaign_product_id"),
        F.any_value("sales_channel_id").alias("sales_channel_id"),
        F.any_value("sold_ts").alias("sold_ts"),
        F.count(F.lit(1)).alias("copies"),
    )


def with_line_reject_reason(lines: DataFrame, dim: DataFrame, channels: DataFrame,
                            max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                            raw: DataFrame | None = None) -> DataFrame:
    """Adds ``reason``: the first failed check, NULL for a valid line.

    The product check is a lookup join that never sends a hot product's lines
    to a single task; ``raw``, the table the lines come from, serves to find the
    hot products. The channel table is small and broadcast after a size check.
    """
    products = dim.select("campaign_product_id").distinct().withColumn("_known_product", F.lit(True))
    chans = broadcast_small(channels.select("sales_channel_id").distinct().withColumn("_known_channel", F.lit(True)))
    reason = (
        F.when(F.col("_known_product").isNull(), SOLD_LINE_REASONS[0])
        .when(F.col("sales_channel_id").isNull(), SOLD_LINE_REASONS[1])
        .when(F.col("_known_channel").isNull(), SOLD_LINE_REASONS[2])
    )
    return (
        lookup_join(lines, products, "campaign_product_id", "line_item_id", "left", max_broadcast_bytes,
                    hot_from=raw)
        .join(chans, "sales_channel_id", "left")
        .withColumn("reason", reason)
        .drop("_known_product", "_known_channel")
    )


def sold_lines(facts: DataFrame, dim: DataFrame, channels: DataFrame) -> DataFrame:
    """Valid distinct lines: known campaign product and known, non-NULL channel."""
    checked = with_line_reject_reason(distinct_lines(facts), dim, channels, raw=facts)
    return checked.where(F.col("reason").isNull()).select(*SOLD_LINE_COLUMNS)


def sold_line_rejects(facts: DataFrame, dim: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct lines that fail validation, with the first reason and their copy count."""
    checked = with_line_reject_reason(lines_with_copies(facts), dim, channels, raw=facts)
    return checked.where(F.col("reason").isNotNull()).select(*SOLD_LINE_COLUMNS, "reason", "copies")


def lines_per_product(facts: DataFrame) -> DataFrame:
    """Distinct lines and first and last sale time per campaign product."""
    return distinct_lines(facts).groupBy("campaign_product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("sold_ts").alias("first_sold"),
        F.max("sold_ts").alias("last_sold"),
    )


def sales_by_campaign_product(facts: DataFrame) -> DataFrame:
    return lines_per_product(facts)


def campaign_sales(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per campaign: distinct lines, SKUs and products sold, and the sale period seen."""
    per_product = lines_per_product(facts)
    return (
        per_product.join(dim.select("campaign_product_id", "campaign_id", "sku", "product_id"),
                         "campaign_product_id", "inner")
        .groupBy("campaign_id")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.count_distinct("sku").alias("skus"),
            F.count_distinct("product_id").alias("products"),
            F.min("first_sold").alias("first_sold"),
            F.max("last_sold").alias("last_sold"),
        )
    )


def sell_through(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (campaign, SKU) group of product records: lines sold over the largest stock."""
    per_product = lines_per_product(facts).select("campaign_product_id", "lines")
    return (
        dim.select("campaign_product_id", "campaign_id", "sku", "total_stock")
        .join(per_product, "campaign_product_id", "left")
        .groupBy("campaign_id", "sku")
        .agg(
            F.max("total_stock").alias("stock"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        )
        .withColumn("rate", F.when(F.col("stock") != 0, F.col("lines") / F.col("stock")))
    )


def sell_through_by_discount(facts: DataFrame, dim: DataFrame, width: int = 10) -> DataFrame:
    """Sell-through per discount band, relating the depth of a discount to sales.

    Each campaign product record is banded by its discount off MSRP
    (:func:`~campaign_analytics.functions.columns.discount_band`, NULL kept as a
    band of its own). A (campaign, SKU, band) group offers the largest stock of
    its records and sells the distinct lines of all of them. Lines are counted
    per product before they meet the product table, so a hot product is
    aggregated map-side and never joined line by line; the band rollup is a
    second, small aggregation over groups.
    """
    per_product = lines_per_product(facts).select("campaign_product_id", "lines")
    groups = (
        dim.select("campaign_product_id", "campaign_id", "sku", "total_stock",
                   C.discount_band("msrp", "sale_price", width).alias("discount_band"))
        .join(per_product, "campaign_product_id", "left")
        .groupBy("campaign_id", "sku", "discount_band")
        .agg(F.max("total_stock").alias("stock"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"))
    )
    return (
        groups.groupBy("discount_band")
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("stock").alias("stock"),
             F.sum("lines").cast("long").alias("lines"))
        .withColumn("rate", F.when(F.col("stock") != 0, F.col("lines") / F.col("stock")))
    )


def daily_campaign_sales(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct lines per campaign and UTC sale date."""
    per_day = (
        distinct_lines(facts)
        .groupBy("campaign_product_id", C.utc_date("sold_ts").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_day.join(dim.select("campaign_product_id", "campaign_id"), "campaign_product_id", "inner")
        .groupBy("campaign_id", "sale_date")
        .agg(F.sum("n").cast("long").alias("lines"))
    )


def sales_after_close(facts: DataFrame, dim: DataFrame, campaigns: DataFrame,
                      max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Distinct lines sold strictly after their campaign's effective stop, with whole hours late.

    The stop is resolved per campaign product first (a product-level table);
    lines then meet it in a lookup join that spreads hot products over many tasks.
    """
    camp = campaigns.select(F.col("id").alias("campaign_id"), C.effective_stop().alias("stop"))
    stops = dim.select("campaign_product_id", "campaign_id").join(camp, "campaign_id", "inner")
    df = lookup_join(distinct_lines(facts), stops, "campaign_product_id", "line_item_id", "inner",
                     max_broadcast_bytes, hot_from=facts).where(F.col("sold_ts") > F.col("stop"))
    hours = F.floor((F.unix_micros("sold_ts") - F.unix_micros("stop")) / F.lit(C.MICROS_PER_HOUR))
    return df.select("line_item_id", "campaign_product_id", "campaign_id", "sold_ts", "stop",
                     hours.cast("long").alias("hours_late"))


def top_campaign_products(facts: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Campaign products with rank <= ``k`` by distinct lines, ties kept.

    No global window: the k-th largest count comes from a distributed top-k
    (``orderBy().limit()`` keeps k rows per partition) as a scalar subquery, the
    products at or above it are selected, and ranks are computed over their
    distinct counts, of which there are at most ``k``.
    """
    per_product = lines_per_product(facts).select("campaign_product_id", "lines")
    threshold = per_product.orderBy(F.desc("lines")).limit(k).agg(F.min("lines")).scalar()
    top = per_product.where(F.col("lines") >= threshold)
    counts = top.groupBy("lines").agg(F.count(F.lit(1)).alias("n"))
    above = F.coalesce(
        F.sum("n").over(Window.orderBy(F.desc("lines")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranks = counts.select("lines", (above + 1).cast("int").alias("rank"))
    return (
        top.join(F.broadcast(ranks), "lines", "inner")
        .join(dim.select("campaign_product_id", "campaign_id", "sku"), "campaign_product_id", "left")
        .select("campaign_product_id", "campaign_id", "sku", "lines", "rank")
    )


def campaign_sell_through(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per campaign: stock offered (the largest stock of each SKU's records, summed),
    distinct lines sold, and their ratio, the sales outcome behind campaign features."""
    groups = sell_through(facts, dim)
    return (
        groups.groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("skus"), F.sum("stock").alias("stock"), F.sum("lines").cast("long").alias("lines"))
        .withColumn("rate", F.when(F.col("stock") != 0, F.col("lines") / F.col("stock")))
    )


def campaign_revenue(facts: DataFrame, dim: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per campaign: distinct lines sold, lines without a known amount, and units and revenue of the others.

    Lines and invoice rows are made distinct by line id and joined on it, so one
    shuffle of each serves both; amounts are summed per campaign product before
    the campaign is looked up. Lines of unknown products are left out.
    """
    known = F.col("units").isNotNull() & F.col("unit_price").isNotNull()
    tasks = tasks_for(facts, invoices)
    lines = one_per_key(facts, "line_item_id", tasks=tasks).select("line_item_id", "campaign_product_id")
    amounts = one_per_key(invoices, "line_item_id", tasks=tasks).select("line_item_id", "units", "unit_price")
    per_product = lines.join(amounts, "line_item_id", "left").groupBy("campaign_product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~known).alias("unpriced_lines"),
        F.sum(F.when(known, F.col("units"))).alias("units"),
        F.sum(F.col("units") * F.col("unit_price")).alias("revenue"),
    )
    sums = [F.sum(c).alias(c) for c in ("lines", "unpriced_lines", "units")]
    return (
        per_product.join(dim.select("campaign_product_id", "campaign_id"), "campaign_product_id")
        .groupBy("campaign_id").agg(*sums, F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
