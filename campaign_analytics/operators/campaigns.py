"""Campaign-level features: one row per campaign, from listing features.

Listings are rolled up to (campaign, product) first, so a product offered in many
sizes counts once; campaign features are then aggregates over products. Both
levels are plain ``groupBy`` aggregations with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C
from campaign_analytics.operators.products import embedding_columns, quoted

CAMPAIGN_FEATURE_COLUMNS = [
    "campaign_id", "year", "duration", "product_count", "inventory_available", "avg_units_per_product",
    "median_msrp", "avg_msrp", "product_variance", "share_seen_before", "avg_discount", "median_discount",
]


def product_rollup(listing_features: DataFrame, mean_cols=None, with_first_start: bool = True) -> DataFrame:
    """Per (campaign, product), NULL product included: units, mean price, discount and
    the mean of each of ``mean_cols`` (the embedding columns by default).

    Also carries the campaign's start, year and duration and, with
    ``with_first_start``, the product's earliest start over the whole input,
    which ``share_seen_before`` compares against.
    """
    means = embedding_columns(listing_features) if mean_cols is None else list(mean_cols)
    df = listing_features.withColumn("_discount", C.discount_fraction())
    per_product = df.groupBy("campaign_id", "product_id").agg(
        F.sum("available_units").alias("units"),
        F.avg(F.col("retail_price").cast("double")).alias("msrp"),
        F.avg("_discount").alias("discount"),
        F.max("start").alias("start"),
        F.max("year").alias("year"),
        F.max("duration").alias("duration"),
        *[F.avg(quoted(c).cast("double")).alias(c) for c in means],
    )
    if not with_first_start:
        return per_product
    # The earliest start per product is a partial aggregation over the roll-up
    # itself, joined back on the product: a product listed by many campaigns is
    # then a skewed join key that adaptive execution can split, where a window
    # partitioned by product would sort all of its rows in one task.
    first_start = (
        per_product.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.min("start").alias("product_first_start"))
    )
    return per_product.join(first_start, "product_id", "left")


def _sum_skipping_nulls(cols) -> Column:
    """Sum of the non-NULL values among ``cols``; NULL when all are NULL."""
    if not cols:
        return F.lit(None).cast("double")
    arr = F.filter(F.array(*cols), lambda x: x.isNotNull())
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x))


def feature_aggregates(variance_cols) -> dict[str, Column]:
    """Each campaign feature as an aggregate over one campaign's product rows.

    A NULL product counts only towards ``inventory_available``; every other
    feature is taken over real products. Medians are exact and interpolated.
    """
    real = F.col("product_id").isNotNull()

    def over_products(c):
        return F.when(real, F.col(c))

    seen_before = F.when(real, (F.col("product_first_start") < F.col("start")).cast("double"))
    variances = [F.var_pop(F.when(real, quoted(c))) for c in variance_cols]
    return {
        "year": F.max("year").cast("int"),
        "duration": F.max("duration").cast("int"),
        "product_count": F.count_if(real).cast("long"),
        "inventory_available": F.sum("units").cast("long"),
        "avg_units_per_product": F.avg(over_products("units")).cast("double"),
        "median_msrp": F.median(over_products("msrp")).cast("double"),
        "avg_msrp": F.avg(over_products("msrp")).cast("double"),
        "product_variance": _sum_skipping_nulls(variances).cast("double"),
        "share_seen_before": F.avg(seen_before).cast("double"),
        "avg_discount": F.avg(over_products("discount")).cast("double"),
        "median_discount": F.median(over_products("discount")).cast("double"),
    }


def campaign_features(listing_features: DataFrame) -> DataFrame:
    """Assortment, stock, price, diversity, novelty and discount features per campaign,
    all from one product roll-up and one aggregation."""
    aggs = feature_aggregates(embedding_columns(listing_features))
    products = product_rollup(listing_features)
    return products.groupBy("campaign_id").agg(*[aggs[c].alias(c) for c in CAMPAIGN_FEATURE_COLUMNS[1:]])


def campaign_feature(listing_features: DataFrame, name: str, variance_cols=None) -> DataFrame:
    """One campaign feature: ``campaign_id`` and the column ``name``."""
    cols = embedding_columns(listing_features) if variance_cols is None else list(variance_cols)
    products = product_rollup(listing_features, cols, with_first_start=(name == "share_seen_before"))
    return products.groupBy("campaign_id").agg(feature_aggregates(cols)[name].alias(name))


def product_count(listing_features: DataFrame) -> DataFrame:
    """Distinct products offered."""
    return campaign_feature(listing_features, "product_count")


def inventory_available(listing_features: DataFrame) -> DataFrame:
    """Total available units, listings without a product included."""
    return campaign_feature(listing_features, "inventory_available")


def avg_units_per_product(listing_features: DataFrame) -> DataFrame:
    """Mean available units per product."""
    return campaign_feature(listing_features, "avg_units_per_product")


def median_msrp(listing_features: DataFrame) -> DataFrame:
    """Exact median of the products' mean list prices."""
    return campaign_feature(listing_features, "median_msrp")


def avg_msrp(listing_features: DataFrame) -> DataFrame:
    """Mean of the products' mean list prices."""
    return campaign_feature(listing_features, "avg_msrp")


def product_variance(listing_features: DataFrame, cols=None) -> DataFrame:
    """Sum over ``cols`` of their population variance across products: assortment
    diversity over the embedding by default, price spread with ``["retail_price"]``."""
    return campaign_feature(listing_features, "product_variance", cols)


def share_seen_before(listing_features: DataFrame) -> DataFrame:
    """Fraction of products already listed in a campaign with a strictly earlier start."""
    return campaign_feature(listing_features, "share_seen_before")


def avg_discount(listing_features: DataFrame) -> DataFrame:
    """Mean of the products' mean discount fractions."""
    return campaign_feature(listing_features, "avg_discount")


def median_discount(listing_features: DataFrame) -> DataFrame:
    """Exact median of the products' mean discount fractions."""
    return campaign_feature(listing_features, "median_discount")


def campaign_price_variance(listing_features: DataFrame) -> DataFrame:
    """Per campaign: products with a price and the population variance of their mean prices."""
    per_product = listing_features.groupBy("campaign_id", "product_id").agg(
        F.avg(F.col("retail_price").cast("double")).alias("msrp")
    )
    price = F.when(F.col("product_id").isNotNull(), F.col("msrp"))
    return per_product.groupBy("campaign_id").agg(
        F.count(price).alias("products"),
        F.var_pop(price).alias("price_variance"),
    )
