"""Listing features: cleaned listings joined to product features, with calendar,
discount and history columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C
from campaign_analytics.operators.listings import LISTING_COLUMNS
from campaign_analytics.operators.products import (
    DEFAULT_TIMEZONE,
    DEFAULT_VERSION,
    FIXED_FEATURE_COLUMNS,
    select_feature_columns,
    select_feature_version,
)


def attach_product_features(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Left join on the exact SKU text; ``sku`` becomes the first column.

    Unmatched listings keep NULL features. A SKU with several feature rows repeats
    its listings; run the feature key check first to find such SKUs. The join is
    left to adaptive execution: features are broadcast only when their measured
    size is under the session's broadcast threshold.
    """
    return listings.join(features, "sku", "left")


def with_year(df: DataFrame, ts: str = "start") -> DataFrame:
    """Calendar year of the effective start, in UTC."""
    return df.withColumn("year", C.utc_year(ts))


def with_duration(df: DataFrame, begin: str = "start", end: str = "stop") -> DataFrame:
    """Calendar days from start to stop in UTC; the same day is 0, negatives stay."""
    return df.withColumn("duration", C.utc_day_diff(end, begin))


def listing_features(listings: DataFrame, features: DataFrame) -> DataFrame:
    """The flagship table: listings, their product features, year and duration."""
    return with_duration(with_year(attach_product_features(listings, features)))


def listing_features_by_date(listings: DataFrame, snapshots: DataFrame, dates: list, timezone: str = DEFAULT_TIMEZONE,
                             version: str = DEFAULT_VERSION) -> DataFrame:
    """``listing_features`` of every one of ``dates``, with the snapshot date as ``as_of``.

    All dates share one join. For that, a SKU gets a row without features for each date
    whose snapshot misses it; listings of SKUs that no snapshot has are repeated per date after the join.
    """
    of_dates = select_feature_version(snapshots, timezone, version).where(F.col("snapshot_date").isin(dates))
    known = select_feature_columns(of_dates, ("snapshot_date", *FIXED_FEATURE_COLUMNS)).distinct().withColumnRenamed("snapshot_date", "as_of")
    every = F.array(*[F.lit(d) for d in dates])
    missed = of_dates.groupBy("sku").agg(F.collect_set("snapshot_date").alias("_held")) \
        .select("sku", F.explode(F.array_except(every, "_held")).alias("as_of"))
    found = listing_features(listings, known.unionByName(missed, allowMissingColumns=True))
    own = F.when(F.col("as_of").isNull(), every).otherwise(F.array("as_of"))
    return found.withColumn("as_of", F.explode(own))


def with_feature_date(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``feature_date``: the newest snapshot date before the UTC day of the listing's start, NULL if there is none.

    The dates are looked up for each distinct start day. Both are days of a calendar, a
    few hundred a year at any number of listings, so one task orders them all.
    """
    no_date = F.lit(None).cast("date")
    starts = listings.select(C.utc_date("start").alias("_day")).distinct().select("_day", no_date.alias("_taken"))
    taken = snapshots.select("snapshot_date").distinct().select(F.col("snapshot_date").alias("_day"), F.col("snapshot_date").alias("_taken"))
    earlier = Window.orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    known = starts.union(taken).withColumn("feature_date", F.max("_taken").over(earlier)).where(F.col("_taken").isNull())
    return listings.withColumn("_day", C.utc_date("start")).join(F.broadcast(known.drop("_taken")), "_day", "left").drop("_day")


def listing_features_at_start(listings: DataFrame, snapshots: DataFrame, timezone: str = DEFAULT_TIMEZONE,
                              version: str = DEFAULT_VERSION) -> DataFrame:
    """Listing features as they were known when each campaign started.

    Like ``listing_features``, but every listing gets the features of its own
    ``feature_date``, so nothing that was learned about a product later reaches it. A
    SKU that is missing from that snapshot keeps NULL features. ``snapshots`` holds all
    dates; those that no campaign needs are dropped before anything is shuffled.
    ``listings`` is read twice and should be a written table.
    """
    dated = with_feature_date(listings, snapshots)
    needed = dated.select(F.col("feature_date").alias("snapshot_date")).distinct()
    of_version = select_feature_version(snapshots, timezone, version).join(F.broadcast(needed), "snapshot_date", "left_semi")
    known = select_feature_columns(of_version, ("snapshot_date", *FIXED_FEATURE_COLUMNS)).distinct() \
        .withColumnRenamed("snapshot_date", "feature_date")
    found = with_duration(with_year(dated.join(known, ["sku", "feature_date"], "left")))
    return found.select("sku", *[c for c in found.columns if c not in ("sku", "feature_date")], "feature_date")


def with_discount(df: DataFrame) -> DataFrame:
    """``percent_discount``: the discount off list price as a fraction (0.25 = a quarter off)."""
    return df.withColumn("percent_discount", C.discount_fraction())


def with_earlier_months(df: DataFrame, key: str) -> DataFrame:
    """Adds ``_month`` of the start and, for the rows of the same ``key`` in earlier months,
    their number ``_rows_before`` and latest start ``_start_before``.

    A history is ordered within a month, and these two carry it on from one month to
    the next. So the rows of a key that is listed very often are dealt over many
    tasks; only one row per key and month meets in one. ``df`` is read twice.
    """
    month = F.trunc(C.utc_date("start"), "month")
    earlier = Window.partitionBy("_key").orderBy("_of_month").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        df.groupBy(F.col(key).alias("_key"), month.alias("_of_month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("start").alias("_last"))
        .select("_key", "_of_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
                F.max("_last").over(earlier).alias("_start_before"))
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_month").eqNullSafe(F.col("_of_month"))
    return df.withColumn("_month", month).join(before, same).drop("_key", "_of_month")


def with_sku_history(df: DataFrame) -> DataFrame:
    """``previously_sold``, 1 when the same SKU has an earlier listing in (start, campaign_id)
    order, else 0, and ``lag_start``, the start of the listing before, NULL for the first."""
    in_month = Window.partitionBy("sku", "_month").orderBy("start", "campaign_id")
    return with_earlier_months(df, "sku").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(in_month) > 1).cast("int").alias("previously_sold"),
        F.coalesce(F.lag("start").over(in_month), "_start_before").alias("lag_start"),
    )


def with_previously_sold(df: DataFrame) -> DataFrame:
    """1 when the same SKU has an earlier listing in (start, campaign_id) order, else 0."""
    return with_sku_history(df).drop("lag_start")


def with_previous_start(df: DataFrame) -> DataFrame:
    """``lag_start``: start of the SKU's preceding listing, NULL for its first."""
    return with_sku_history(df).drop("previously_sold")


def listing_history(listings: DataFrame) -> DataFrame:
    """Per listing: listed before, and when; sorted by product, then campaign.

    Compute the history on the whole input before narrowing to any date range.
    """
    hist = with_sku_history(listings.select("sku", "campaign_id", "name", "start", "product_id"))
    return hist.orderBy("product_id", "campaign_id").select(
        "sku", "campaign_id", "name", "start", "previously_sold", "lag_start"
    )


def listing_discounts(listings: DataFrame) -> DataFrame:
    return with_discount(listings).select(*LISTING_COLUMNS, "percent_discount")


def listings_without_features(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct (campaign, SKU, product) of listings whose SKU has no feature row."""
    return (
        listings.join(features.select("sku"), "sku", "left_anti")
        .select("campaign_id", "sku", "product_id")
        .distinct()
    )


def feature_coverage(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Per campaign: distinct listed SKUs, how many have features, and the share."""
    known = features.select("sku").distinct().withColumn("has_features", F.lit(1))
    skus = listings.select("campaign_id", "sku").distinct()
    return (
        skus.join(known, "sku", "left")
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("has_features").alias("with_features"),
        )
        .withColumn("share", F.col("with_features") / F.col("listings"))
    )


def campaign_category_mix(features: DataFrame) -> DataFrame:
    """Per campaign and category: distinct products and distinct listed SKUs."""
    return features.groupBy("campaign_id", "product_category_value").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("sku").alias("listings"),
    )


def product_listing_history(listings: DataFrame) -> DataFrame:
    """Per (campaign, product): how many campaigns listed the product with a strictly
    earlier start, and the UTC calendar days since the latest such start.

    Works on distinct (product, campaign, start), so sizes of a product count once.
    """
    in_month = Window.partitionBy("product_id", "_month").orderBy(F.unix_micros("start"))
    earlier = in_month.rangeBetween(Window.unboundedPreceding, -1)
    listed = listings.where(F.col("product_id").isNotNull()).select("campaign_id", "product_id", "start").distinct()
    last = F.coalesce(F.max("start").over(earlier), F.col("_start_before"))
    return with_earlier_months(listed, "product_id").withColumn("_last", last).select(
        "campaign_id", "product_id", "start",
        (F.col("_rows_before") + F.rank().over(in_month) - 1).cast("long").alias("earlier_campaigns"),
        C.utc_day_diff("start", "_last").alias("days_since_last"),
    )
