"""Jobs over product snapshots and listing features for one run date.

``as_of`` is always checked to lie before today in UTC; when a caller gives
none, the newest snapshot date in the data is used. Every snapshot read
compares the date with a literal, so only that date's rows are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_analytics.operators import campaigns as camp_ops
from campaign_analytics.operators import features as feat_ops
from campaign_analytics.operators import preparation as prep
from campaign_analytics.operators import products as prod_ops
from campaign_analytics.operators import alternatives, pricing, quality, reports, similarity
from campaign_analytics.plans import storage
from campaign_analytics.plans.inputs import output_dir, run_date, snapshot, tables
from campaign_analytics.plans.listing_runs import cleaned_listings


def features_for(spark: SparkSession, data_dir: str, day, timezone: str = prod_ops.DEFAULT_TIMEZONE,
                 version: str = prod_ops.DEFAULT_VERSION) -> DataFrame:
    return prod_ops.product_features(snapshot(spark, data_dir, day), timezone, version)


def listing_features_for(spark: SparkSession, data_dir: str, day) -> DataFrame:
    """The flagship plan for one checked date: cleaned listings with that date's features."""
    return feat_ops.listing_features(cleaned_listings(spark, data_dir), features_for(spark, data_dir, day))


def snapshot_for_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every snapshot row of exactly ``as_of``, repeats kept."""
    return snapshot(spark, data_dir, run_date(spark, data_dir, as_of))


def product_features(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None,
                     timezone: str = prod_ops.DEFAULT_TIMEZONE, version: str = prod_ops.DEFAULT_VERSION) -> DataFrame:
    """Deduplicated features of ``as_of``, written as that date's partition; returns the written rows."""
    day = run_date(spark, data_dir, as_of)
    out = f"{output_dir(spark, 'features', out_dir)}/product_features"
    storage.write_dated(features_for(spark, data_dir, day, timezone, version), out, day)
    return storage.read_dated(spark, out, day).drop("as_of")


def listing_features(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The flagship table for ``as_of``, written as that date's partition; returns the written rows.

    Only the ``as_of`` partition is replaced, so a rerun after a stop gives the same table.
    """
    day = run_date(spark, data_dir, as_of)
    out = f"{output_dir(spark, 'features', out_dir)}/listing_features"
    storage.write_dated(listing_features_for(spark, data_dir, day), out, day)
    return storage.read_dated(spark, out, day).drop("as_of")


def feature_null_profile(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows and NULLs of every column of the product features and of the listing features of ``as_of``."""
    day = run_date(spark, data_dir, as_of)
    return quality.source_null_profile({
        "product_features": features_for(spark, data_dir, day), "listing_features": listing_features_for(spark, data_dir, day)})


def feature_key_conflicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return prod_ops.feature_key_conflicts(features_for(spark, data_dir, run_date(spark, data_dir, as_of)))


def listings_without_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    day = run_date(spark, data_dir, as_of)
    return feat_ops.listings_without_features(cleaned_listings(spark, data_dir), features_for(spark, data_dir, day))


def feature_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    day = run_date(spark, data_dir, as_of)
    return feat_ops.feature_coverage(cleaned_listings(spark, data_dir), features_for(spark, data_dir, day))


def listings_by_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.listings_by_type(listing_features_for(spark, data_dir, run_date(spark, data_dir, as_of)))


def campaign_category_mix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return feat_ops.campaign_category_mix(listing_features_for(spark, data_dir, run_date(spark, data_dir, as_of)))


def snapshot_drift(spark: SparkSession, data_dir: str, old_date=None, new_date=None) -> DataFrame:
    """Drift between two snapshot dates; by default the two newest dates in the data."""
    (snaps,) = tables(spark, data_dir, "product_snapshots")
    if old_date is None or new_date is None:
        dates = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
        new_date = new_date or dates[-1]
        old_date = old_date or (dates[-2] if len(dates) > 1 else dates[-1])
    return prod_ops.snapshot_drift(snaps, old_date, new_date)


def campaign_features(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """One row per campaign for ``as_of``, written as that date's partition; returns the written rows.

    The listing features are written first: the campaign features read them twice, and
    the listing sources are joined once.
    """
    day = run_date(spark, data_dir, as_of)
    out = f"{output_dir(spark, 'features', out_dir)}/campaign_features"
    scratch = storage.new_run_dir(spark, "joined_features")
    storage.write_table(listing_features_for(spark, data_dir, day), scratch)
    try:
        storage.write_dated(camp_ops.campaign_features(spark.read.parquet(scratch)), out, day)
    finally:
        storage.remove_own(spark, scratch)
    return storage.read_dated(spark, out, day).drop("as_of")


def campaign_price_variance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return camp_ops.campaign_price_variance(listing_features_for(spark, data_dir, run_date(spark, data_dir, as_of)))


def staged_campaign_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Campaign features written once to this run's folder, so the statistics passes that
    follow read a small table instead of recomputing the feature pipeline."""
    return campaign_features(spark, data_dir, as_of, storage.new_run_dir(spark, "campaign_features"))


def imputed_campaign_features(spark: SparkSession, data_dir: str, as_of=None, strategy: str = "mean") -> DataFrame:
    feats = staged_campaign_features(spark, data_dir, as_of)
    return prep.impute(feats, strategy=strategy)


def normalized_campaign_features(spark: SparkSession, data_dir: str, as_of=None, strategy: str = "mean",
                                 method: str = "zscore") -> DataFrame:
    feats = staged_campaign_features(spark, data_dir, as_of)
    cols = prep.numeric_columns(feats)
    imputed = prep.apply_fill(feats, prep.fill_values(feats, cols, strategy))
    return prep.apply_scaling(imputed, prep.scaling_stats(imputed, cols), method)


def encoded_categories(spark: SparkSession, data_dir: str, as_of=None,
                       column: str = "product_category_value") -> DataFrame:
    day = run_date(spark, data_dir, as_of)
    return prep.encode_categories(listing_features_for(spark, data_dir, day), column)


def similar_products(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """For each product the ``k`` products with the most similar text embeddings as of a snapshot date."""
    (variants,) = tables(spark, data_dir, "variants")
    vectors = similarity.product_vectors(features_for(spark, data_dir, run_date(spark, data_dir, as_of)), variants)
    path = storage.new_run_dir(spark, "product_vectors")
    storage.write_table(vectors, path)
    return similarity.similar_products(spark.read.parquet(path), k)


def listing_features_at_start(spark: SparkSession, data_dir: str, snapshots: DataFrame | None = None) -> DataFrame:
    """Listing features as known when each campaign started, from the history of product snapshots.

    ``snapshots`` replaces the stored history when given.
    """
    if snapshots is None:
        (snapshots,) = tables(spark, data_dir, "product_snapshots")
    path = storage.new_run_dir(spark, "listings_at_start")
    storage.write_table(cleaned_listings(spark, data_dir), path)
    return feat_ops.listing_features_at_start(spark.read.parquet(path), snapshots)


def sold_out_alternatives(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """For each SKU that sold out during a campaign, the ``k`` most similar SKUs that the campaign still had."""
    sources = tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "invoice_line_items")
    path = storage.new_run_dir(spark, "stocked_skus")
    storage.write_table(alternatives.stocked_skus(*sources, features_for(spark, data_dir, run_date(spark, data_dir, as_of))), path)
    return alternatives.sold_out_alternatives(spark.read.parquet(path), k)


def price_response(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per product category, how strongly the units sold respond to price."""
    sold = pricing.prices_paid(*tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "invoice_line_items"))
    return pricing.price_response(sold, features_for(spark, data_dir, run_date(spark, data_dir, as_of)))
