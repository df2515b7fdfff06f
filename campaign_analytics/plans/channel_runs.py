"""Jobs over sold campaign products, sales channels and member revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_analytics.operators import channels, revenue
from campaign_analytics.plans import storage
from campaign_analytics.plans.inputs import channel_sources, output_dir, tables
from campaign_analytics.plans.listing_runs import cleaned_listings


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.join_channel_sales(*channel_sources(spark, data_dir))


def channel_stock_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_stock_max(*channel_sources(spark, data_dir))


def channel_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings derived from sold lines, resolved against the campaign type, written as a table."""
    path = f"{output_dir(spark, 'channel_listings', out_dir)}/channel_listings"
    storage.write_table(channels.channel_listings(*channel_sources(spark, data_dir)), path)
    return spark.read.parquet(path)


def subchannel_conflicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows the subchannel rule drops, written to a quarantine table beside the channel listings."""
    path = f"{output_dir(spark, 'channel_listings', out_dir)}/subchannel_conflicts"
    storage.write_table(channels.subchannel_conflicts(*channel_sources(spark, data_dir)), path)
    return spark.read.parquet(path)


def listing_subchannels(spark: SparkSession, data_dir: str) -> DataFrame:
    (rev,) = tables(spark, data_dir, "member_revenue")
    return channels.attach_subchannel(cleaned_listings(spark, data_dir), rev)


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    (rev,) = tables(spark, data_dir, "member_revenue")
    return channels.reconcile_channels(rev, cleaned_listings(spark, data_dir))


def campaign_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, facts, chans = tables(spark, data_dir, "campaign_product_dim", "line_item_facts", "sales_channels")
    return channels.campaign_channel_mix(dim, facts, chans)


def revenue_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    (rev,) = tables(spark, data_dir, "member_revenue")
    return revenue.with_season(rev)


def season_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    (rev,) = tables(spark, data_dir, "member_revenue")
    return revenue.season_channel_mix(rev)


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    (rev,) = tables(spark, data_dir, "member_revenue")
    return revenue.approx_distinct_skus(rev)
