"""Jobs over the listing sources: cleaned listings, their quarantine, gates,
profiles, anomaly reports and listing-derived reports.

Each function takes the session and the folder holding the source tables and
returns a DataFrame. Jobs whose result is a table of record write it first and
return what they wrote; the others return a plan for the caller's action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.operators import channels, competition, components
from campaign_analytics.operators import features as feat_ops
from campaign_analytics.operators import listings as list_ops
from campaign_analytics.operators import quality
from campaign_analytics.operators import reports
from campaign_analytics.plans import incremental, storage
from campaign_analytics.plans.inputs import listing_sources, output_dir, tables
from campaign_analytics.sources import stream_table

# Source tables profiled by ``source_null_profile``.
SOURCE_TABLES = (
    "campaigns", "variants", "campaign_variants", "product_snapshots", "survey_options",
    "sales_channels", "campaign_product_dim", "line_item_facts", "member_revenue",
)

PRICE_COLUMNS = ("sale_price", "retail_price")
SUMMARY_COLUMNS = ("sale_price", "retail_price", "stock_total")


def gate_counts(extract: DataFrame) -> dict:
    """Violations of both listing gates on a listing extract, from one aggregation."""
    return {k: int(v) for k, v in quality.listing_gate_violations(extract).first().asDict().items()}


def assert_clean(listings: DataFrame) -> None:
    """Raise with a sample of offending rows if cleaned listings repeat a key or hold a row deleted before its start."""
    quality.assert_unique(listings)
    quality.assert_none_deleted_before_start(listings)


def cleaned_listing_gates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Violations of both checks on the cleaned listings; in strict mode any violation raises."""
    listings = cleaned_listings(spark, data_dir)
    if strict:
        assert_clean(listings)
    unique = quality.unique_key_violations(listings).select(F.lit("unique_listing").alias("check_name"), "violations")
    deleted = quality.deleted_before_start_violations(listings) \
        .select(F.lit("none_deleted_before_start").alias("check_name"), "violations")
    return unique.union(deleted)


def write_listings(spark: SparkSession, data_dir: str, out: str, strict: bool = False) -> dict:
    """Write ``out/campaign_listings`` and the gate report ``out/_gates``; return the gate counts.

    The extract is staged once in a scratch folder, so the gates and the cleaning
    read the joined rows instead of joining the sources again. The report counts the
    raw extract. In strict mode the cleaned listings are checked, so rows that
    cleaning removes do not fail a run; a failure raises before any table is written.
    """
    campaigns, cv, variants = listing_sources(spark, data_dir)
    scratch = storage.new_run_dir(spark, "listing_extract")
    storage.write_table(list_ops.listing_extract(campaigns, cv, variants), scratch)
    try:
        extract = spark.read.parquet(scratch)
        gates = gate_counts(extract)
        listings = list_ops.clean_listings(extract)
        if strict:
            assert_clean(listings)
        storage.write_table(listings, f"{out}/campaign_listings")
        storage.write_json(spark, gates, f"{out}/_gates")
    finally:
        storage.remove_own(spark, scratch)
    return gates


def campaign_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Cleaned listings of real campaigns, written as a table; returns the written table."""
    out = output_dir(spark, "campaign_listings", out_dir)
    write_listings(spark, data_dir, out, strict)
    return spark.read.parquet(f"{out}/campaign_listings")


def listing_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct joined listings the cleaning drops, with their first failing rule,
    written to ``listing_rejects`` beside the cleaned listings."""
    out = output_dir(spark, "campaign_listings", out_dir)
    storage.write_table(list_ops.listing_rejects(*listing_sources(spark, data_dir)), f"{out}/listing_rejects")
    return spark.read.parquet(f"{out}/listing_rejects")


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings as a plan, for reports that do not store them."""
    return list_ops.campaign_listings(*listing_sources(spark, data_dir))


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_ops.listing_extract(*listing_sources(spark, data_dir))


def real_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    (campaigns,) = tables(spark, data_dir, "campaigns")
    return list_ops.real_campaigns(campaigns)


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings, written to a folder of this run for reports that read them more than once."""
    path = storage.new_run_dir(spark, "cleaned_listings")
    storage.write_table(cleaned_listings(spark, data_dir), path)
    return spark.read.parquet(path)


def listing_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.listing_discounts(cleaned_listings(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.listing_history(staged_listings(spark, data_dir))


def available_before_start(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return list_ops.available_before_start(*listing_sources(spark, data_dir), days=days)


def assortment_timeline(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return list_ops.assortment_timeline(*listing_sources(spark, data_dir), days=days)


def product_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.product_listing_history(staged_listings(spark, data_dir))


def campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_calendar(cleaned_listings(spark, data_dir))


def campaigns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaigns_by_type(cleaned_listings(spark, data_dir))


def duplicate_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(listing_extract(spark, data_dir))


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_report(listing_extract(spark, data_dir))


def unique_listing_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One row: repeated (campaign_id, sku) pairs in the extract; raises in strict mode."""
    extract = listing_extract(spark, data_dir)
    if strict:
        quality.assert_unique(extract)
    return quality.unique_key_violations(extract)


def deleted_before_start_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One row: extract rows deleted before their effective start; raises in strict mode."""
    extract = listing_extract(spark, data_dir)
    if strict:
        quality.assert_none_deleted_before_start(extract)
    return quality.deleted_before_start_violations(extract)


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(cleaned_listings(spark, data_dir))


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_null_profile(dict(zip(SOURCE_TABLES, tables(spark, data_dir, *SOURCE_TABLES))))


def listing_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.listing_duplicate_count(*listing_sources(spark, data_dir))


def orphan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns, cv, variants = listing_sources(spark, data_dir)
    return quality.orphan_listings(cv, campaigns, variants)


def joined_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined listing row, repeats included and uncleaned."""
    return list_ops.join_listings(*listing_sources(spark, data_dir))


def listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_summary(joined_listings(spark, data_dir), SUMMARY_COLUMNS)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_quantiles(joined_listings(spark, data_dir), PRICE_COLUMNS)


def period_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    (campaigns,) = tables(spark, data_dir, "campaigns")
    return quality.period_anomalies(campaigns)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_anomalies(joined_listings(spark, data_dir))


def stock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    (cv,) = tables(spark, data_dir, "campaign_variants")
    return quality.stock_anomalies(cv)


def sku_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    (variants,) = tables(spark, data_dir, "variants")
    return quality.sku_spelling_conflicts(variants)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants grouped into real products where the catalogue holds one product under several ids."""
    (variants,) = tables(spark, data_dir, "variants")
    return components.product_groups(variants, storage.written)


def stock_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    cv, variants, dim = tables(spark, data_dir, "campaign_variants", "variants", "campaign_product_dim")
    return channels.stock_source_mismatch(cv, variants, dim)


def latest_listing_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge listing changes, read as a stream of arriving files, into the listing table.

    Progress is checkpointed under ``out_dir``; a restarted run resumes after the
    last committed batch and a replayed batch leaves the table unchanged.
    """
    out = output_dir(spark, "latest_listing_versions", out_dir)
    changes = stream_table(spark, data_dir, "campaign_variants", max_files_per_trigger)
    incremental.latest_listing_versions_stream(spark, changes, out).awaitTermination()
    return incremental.read_listing_versions(spark, out)


def competing_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of campaigns that ran at the same time and offered the same SKUs."""
    return competition.competing_campaigns(cleaned_listings(spark, data_dir))
