"""Sales channels: campaign products that sold, their subchannel, and how member
revenue lines up with the cleaned listings.

Sold lines are reduced to distinct (campaign product, channel) pairs before any
join, so the join inputs scale with the product catalogue, not with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C
from campaign_analytics.operators.broadcast import broadcast_small
from campaign_analytics.operators.distinct import one_per_key, tasks_for

CHANNEL_SALES_COLUMNS = [
    "campaign_product_id", "sales_channel_id", "subchannel", "campaign_type", "campaign_id",
    "campaign_title", "total_stock", "product_id", "sku", "msrp", "sale_price", "update_date",
    "name", "type", "start", "stop",
]

CHANNEL_LISTING_COLUMNS = CHANNEL_SALES_COLUMNS[2:]

RECONCILE_OUTCOMES = ("unknown_campaign", "unlisted_sku", "type_mismatch", "match")


def join_channel_sales(campaigns: DataFrame, dim: DataFrame, facts: DataFrame, channels: DataFrame,
                       keep_premium: bool = False) -> DataFrame:
    """Distinct sold (campaign product, channel) pairs joined to their product, campaign and channel.

    Unknown products, campaigns or channels and NULL channels drop out; products
    that never sold are absent. Start and stop are the regular times.
    """
    pairs = facts.select("campaign_product_id", "sales_channel_id").distinct()
    camp_cols = [F.col("id").alias("campaign_id"), "name", "type", "start", "stop"]
    if keep_premium:
        camp_cols += ["start_premium", "stop_premium"]
    camp = campaigns.select(*camp_cols)
    joined = (
        pairs.join(dim, "campaign_product_id", "inner")
        .join(camp, "campaign_id", "inner")
        .join(broadcast_small(channels), "sales_channel_id", "inner")
    )
    extra = ["start_premium", "stop_premium"] if keep_premium else []
    return joined.select(*CHANNEL_SALES_COLUMNS, *extra)


def with_max_stock(df: DataFrame, tasks: int) -> DataFrame:
    """``total_stock`` raised to the largest non-NULL stock of the same (campaign, SKU).

    The wide rows are dealt to ``tasks``, where repeats and conflicts can be told without another shuffle.
    """
    return df.repartition(tasks, "campaign_id", "sku").withColumn("total_stock", F.max("total_stock").over(Window.partitionBy("campaign_id", "sku")))


def channel_stock_max(campaigns, dim, facts, channels) -> DataFrame:
    """Sold campaign products, subchannel lower-cased, stock raised to the group maximum."""
    df = join_channel_sales(campaigns, dim, facts, channels).withColumn("subchannel", F.lower("subchannel"))
    return with_max_stock(df, tasks_for(facts)).select(*CHANNEL_LISTING_COLUMNS).distinct()


def _channel_listing_candidates(campaigns, dim, facts, channels) -> DataFrame:
    """Rows the subchannel rule checks: lower-cased, stock maximum, repeats removed, period widened."""
    df = join_channel_sales(campaigns, dim, facts, channels, keep_premium=True)
    df = with_max_stock(df.withColumn("subchannel", F.lower("subchannel")), tasks_for(facts))
    df = df.withColumns({"start": C.effective_start(), "stop": C.effective_stop()})
    return df.select(*CHANNEL_LISTING_COLUMNS).distinct()


def subchannel_conflict():
    """True for a row whose (campaign, SKU) sold through several known subchannels and whose
    subchannel differs from the campaign type as stored; unknown comparisons are False."""
    known = F.count("subchannel").over(Window.partitionBy("campaign_id", "sku"))
    differs = F.coalesce(F.col("subchannel") != F.col("campaign_type"), F.lit(False))
    return (known > 1) & differs


def resolve_subchannels(df: DataFrame) -> DataFrame:
    """Keeps a row unless ``subchannel_conflict`` holds; a group may empty."""
    return df.withColumn("_conflict", subchannel_conflict()).where(~F.col("_conflict")).drop("_conflict")


def channel_listings(campaigns, dim, facts, channels) -> DataFrame:
    """Listings derived from sold lines, resolved against the campaign type."""
    return resolve_subchannels(_channel_listing_candidates(campaigns, dim, facts, channels))


def subchannel_conflicts(campaigns, dim, facts, channels) -> DataFrame:
    """The rows ``channel_listings`` drops for their subchannel, for the quarantine table."""
    df = _channel_listing_candidates(campaigns, dim, facts, channels)
    return df.withColumn("_conflict", subchannel_conflict()).where(F.col("_conflict")).drop("_conflict")


def attach_subchannel(listings: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each listing once per subchannel its campaign sold through, matched on campaign only.

    Revenue is reduced to distinct (campaign, subchannel) pairs first, so the hot
    campaign contributes a handful of rows, not a tenth of all revenue.
    """
    subs = revenue.select("campaign_id", "subchannel").distinct()
    return listings.join(subs, "campaign_id", "left").select(*listings.columns, "subchannel").distinct()


def reconcile_channels(revenue: DataFrame, listings: DataFrame) -> DataFrame:
    """Per revenue subchannel and outcome: distinct (campaign, SKU) pairs.

    The outcome is the first of unknown campaign, unlisted SKU, type mismatch
    (ignoring case; NULL subchannel mismatches) and match.
    """
    triples = revenue.select("campaign_id", "sku", "subchannel").distinct()
    # A campaign has one type, so (campaign, sku, type) holds both lookups and the
    # cleaned listings are computed once for the two of them.
    keys = listings.select("campaign_id", "sku", F.col("type").alias("_type")).distinct()
    camp_types = keys.select("campaign_id", "_type").distinct()
    listed = keys.select("campaign_id", "sku").withColumn("_listed", F.lit(True))
    df = triples.join(camp_types, "campaign_id", "left").join(listed, ["campaign_id", "sku"], "left")
    type_ok = F.coalesce(F.lower("subchannel") == F.lower("_type"), F.lit(False))
    outcome = (
        F.when(F.col("_type").isNull(), RECONCILE_OUTCOMES[0])
        .when(F.col("_listed").isNull(), RECONCILE_OUTCOMES[1])
        .when(~type_ok, RECONCILE_OUTCOMES[2])
        .otherwise(RECONCILE_OUTCOMES[3])
    )
    pairs = df.select("subchannel", outcome.alias("outcome"), "campaign_id", "sku").distinct()
    return pairs.groupBy("subchannel", "outcome").agg(F.count(F.lit(1)).alias("pairs"))


def campaign_channel_mix(dim: DataFrame, facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Per campaign and trimmed lower-cased subchannel: distinct lines and their share.

    Lines are deduplicated by id and counted per (campaign product, channel) before
    the joins, so the hot campaign product is pre-aggregated map-side. A line has
    one product and channel, so the campaign totals are sums of those counts.
    """
    per_pair = (
        one_per_key(facts, "line_item_id")
        .groupBy("campaign_product_id", "sales_channel_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    chans = broadcast_small(channels.select("sales_channel_id", C.trimmed_lower("subchannel").alias("subchannel_lc")))
    mix = (
        per_pair.join(dim.select("campaign_product_id", "campaign_id"), "campaign_product_id", "inner")
        .join(chans, "sales_channel_id", "left")
        .groupBy("campaign_id", "subchannel_lc")
        .agg(F.sum("n").cast("long").alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy("campaign_id"))
    return mix.withColumn("share", F.col("lines") / total)


def stock_source_mismatch(campaign_variants: DataFrame, variants: DataFrame, dim: DataFrame) -> DataFrame:
    """(campaign, SKU) pairs whose listing stock and product-record stock disagree, NULL-safe."""
    var = variants.select(F.col("id").alias("variant_id"), "sku")
    listing = (
        campaign_variants.where(~F.coalesce(F.col("is_deleted") == 1, F.lit(False)))
        .join(var, "variant_id", "inner")
        .where(F.col("sku").isNotNull())
        .groupBy("campaign_id", "sku")
        .agg(F.max("stock_total").alias("listing_stock"))
    )
    record = (
        dim.where(F.col("sku").isNotNull())
        .groupBy("campaign_id", "sku")
        .agg(F.max("total_stock").alias("record_stock"))
    )
    return (
        listing.join(record, ["campaign_id", "sku"], "inner")
        .where(~F.col("listing_stock").eqNullSafe(F.col("record_stock")))
        .withColumn("difference", F.col("record_stock") - F.col("listing_stock"))
        .select("campaign_id", "sku", "listing_stock", "record_stock", "difference")
    )
