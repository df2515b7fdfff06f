"""What every job needs first: its source tables, its run date and its output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_analytics.plans import storage
from campaign_analytics.sources import check_as_of, latest_snapshot_date, read_snapshot, read_table
from campaign_analytics.sources.tables import table_path, table_schema


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named source tables, each read with its declared schema."""
    return [read_table(spark, data_dir, n) for n in names]


def listing_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """campaigns, campaign_variants and variants: the inputs of every listing job."""
    return tables(spark, data_dir, "campaigns", "campaign_variants", "variants")


def channel_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """campaigns, campaign_product_dim, line_item_facts and sales_channels."""
    return tables(spark, data_dir, "campaigns", "campaign_product_dim", "line_item_facts", "sales_channels")


def run_date(spark: SparkSession, data_dir: str, as_of=None):
    """``as_of`` checked to lie before today; when absent, the newest snapshot date in the data."""
    if as_of is None:
        as_of = latest_snapshot_date(spark, data_dir)
    return check_as_of(as_of)


def snapshot(spark: SparkSession, data_dir: str, as_of):
    """The product snapshot rows of exactly ``as_of``; the date filter reaches the scan."""
    return read_snapshot(spark, table_path(data_dir, "product_snapshots"), as_of,
                         schema=table_schema(spark, data_dir, "product_snapshots"))


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir`` when given, else a new folder for this run under the shared root."""
    return out_dir.rstrip("/") if out_dir else storage.new_run_dir(spark, name)
